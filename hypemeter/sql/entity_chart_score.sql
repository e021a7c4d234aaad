SELECT day, entity_id, score FROM chart_score_v;
