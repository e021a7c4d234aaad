SELECT term, entity_id, weight FROM dictionary_v;
