SELECT day, entity_id, score FROM mention_v;
