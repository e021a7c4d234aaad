SELECT day, entity_id, name, score FROM daily_v;
