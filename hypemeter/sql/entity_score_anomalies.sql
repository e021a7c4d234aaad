SELECT day, entity_id, name, score, baseline FROM (
  SELECT a.day, a.entity_id, a.name, a.score,
         coalesce((SELECT sum(b.score) FROM daily_v b WHERE b.entity_id = a.entity_id AND b.name = a.name
                     AND b.day BETWEEN a.day - 7 AND a.day - 1), 0) / 7 AS baseline
  FROM daily_v a)
WHERE score >= 10 AND score >= 3 * baseline;
