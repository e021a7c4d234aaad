SELECT day, entity_id, name, score,
       CAST(rank() OVER (PARTITION BY day ORDER BY round(score, 6) DESC) AS INTEGER) AS position
FROM daily_v;
