, day_pairs AS (
  SELECT m.day, k, c.day AS chart_day
  FROM (SELECT DISTINCT day FROM merged_v) m, (SELECT unnest(range(-14, 15)) AS k) s, (SELECT DISTINCT day FROM charts_v) c
  WHERE c.day = m.day + CAST(k AS INTEGER)
),
scored_both AS (SELECT DISTINCT entity_id FROM mention_v INTERSECT SELECT DISTINCT entity_id FROM chart_score_v),
paired AS (
  SELECT e.entity_id, p.k, m.score AS x, c.score AS y
  FROM scored_both e CROSS JOIN day_pairs p
  LEFT JOIN mention_v m ON m.entity_id = e.entity_id AND m.day = p.day
  LEFT JOIN chart_score_v c ON c.entity_id = e.entity_id AND c.day = p.chart_day
)
SELECT entity_id, CAST(k AS INTEGER) AS k, count(*) AS n_days,
       CASE WHEN min(coalesce(x, 0)) < max(coalesce(x, 0)) AND min(coalesce(y, 0)) < max(coalesce(y, 0))
            THEN corr(coalesce(x, 0), coalesce(y, 0)) END AS correlation
FROM paired GROUP BY 1, 2 HAVING count(x) >= 5 AND count(y) >= 5;
