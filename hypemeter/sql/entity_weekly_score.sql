SELECT CAST(date_trunc('week', day) AS DATE) AS week, entity_id, name, sum(score) AS score,
       CAST(count(DISTINCT day) AS INTEGER) AS n_days
FROM daily_v GROUP BY 1, 2, 3;
