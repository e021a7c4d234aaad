SELECT day, entity_id, sum(pts) AS score FROM (
  SELECT day, entity_id, points AS pts FROM folded_hits WHERE weight = 1
  UNION ALL
  SELECT day, entity_id, min(points) FROM folded_hits h
  WHERE weight < 1
    AND (SELECT count(*) FROM folded_hits o WHERE o.day = h.day AND o.entity_id = h.entity_id) > 1
  GROUP BY day, entity_id, weight)
GROUP BY 1, 2;
