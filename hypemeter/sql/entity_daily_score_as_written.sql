SELECT p.day, p.entity_id, l.name, sum(p.score) AS score
FROM (SELECT day, entity_id, score FROM mention_v
      UNION ALL
      SELECT day, entity_id, sum(100.0 / mean_rank) FROM (
        SELECT c.day, d.entity_id, d.term, avg(c.rank) AS mean_rank
        FROM charts_v c JOIN (SELECT DISTINCT term, entity_id FROM dictionary_v) d ON c.title = d.term
        WHERE c.chart <> 'store_top50'
        GROUP BY 1, 2, 3)
      WHERE mean_rank IS NOT NULL AND mean_rank <> 0 GROUP BY 1, 2) p
JOIN labels_v l ON p.entity_id = l.entity_id
GROUP BY 1, 2, 3;
