SELECT term, entity_id, weight FROM alias_v;
