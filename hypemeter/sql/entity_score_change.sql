SELECT a.day, a.entity_id, a.name, a.score, coalesce(b.score, 0) AS prev_score,
       a.score - coalesce(b.score, 0) AS change
FROM daily_v a LEFT JOIN daily_v b ON b.entity_id = a.entity_id AND b.name = a.name AND b.day = a.day - 1;
