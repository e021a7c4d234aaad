SELECT c.chart, c.day, d.entity_id, min(c.rank) AS best_rank
FROM charts_v c JOIN dictionary_v d ON c.title = d.term
WHERE c.rank IS NOT NULL GROUP BY 1, 2, 3;
