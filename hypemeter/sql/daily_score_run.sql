SELECT day, entity_id, name, score FROM daily_v WHERE day = DATE '2024-11-14';
