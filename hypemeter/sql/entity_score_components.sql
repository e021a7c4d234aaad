SELECT l.day, l.entity_id, l.name, l.strong, l.weak, l.chart, l.strong + l.weak + l.chart AS score FROM (
  SELECT d.day, d.entity_id, d.name,
         coalesce((SELECT sum(points) FROM hits_v h WHERE h.day = d.day AND h.entity_id = d.entity_id AND h.weight = 1), 0) AS strong,
         coalesce((SELECT sum(m) FROM (SELECT min(points) AS m FROM hits_v h
                   WHERE h.day = d.day AND h.entity_id = d.entity_id AND h.weight < 1
                     AND (SELECT count(*) FROM hits_v o WHERE o.day = d.day AND o.entity_id = d.entity_id) >= 2
                   GROUP BY h.weight)), 0) AS weak,
         coalesce((SELECT score FROM chart_score_v c WHERE c.day = d.day AND c.entity_id = d.entity_id), 0) AS chart
  FROM daily_v d) l;
