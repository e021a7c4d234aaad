, sources AS (
  SELECT term, entity_id, weight, false AS is_keyword FROM alias_v
  UNION ALL SELECT term, entity_id, weight, true FROM keyword_v
),
found AS (SELECT m.day, m.n, s.* FROM merged_v m JOIN sources s ON m.term = s.term),
keyword_days AS (
  SELECT DISTINCT k.entity_id, k.term, k.weight, m.day FROM keyword_v k JOIN merged_v m ON k.term = m.term
),
-- all hits of the entity on each day of a keyword; the keyword's own rows are marked
hits AS (
  SELECT d.*, f.weight AS w, f.n, f.is_keyword AND f.term = d.term AND f.weight = d.weight AS own
  FROM keyword_days d JOIN found f ON f.day = d.day AND f.entity_id = d.entity_id
),
cases AS (SELECT *, false AS without FROM hits UNION ALL SELECT *, true FROM hits WHERE NOT own),
tiers AS (
  SELECT entity_id, term, weight, day, without, w, count(*) AS n_rows, sum(n) AS strong, min(n * w) AS least
  FROM cases GROUP BY ALL
),
scored AS (
  SELECT entity_id, term, weight, day, without,
         coalesce(sum(strong) FILTER (WHERE w = 1), 0)
         + CASE WHEN sum(n_rows) >= 2 THEN coalesce(sum(least) FILTER (WHERE w < 1), 0) ELSE 0 END AS score
  FROM tiers GROUP BY ALL
)
SELECT entity_id, term, weight, count(*) FILTER (WHERE NOT without) AS n_days,
       CAST(sum(score) FILTER (WHERE NOT without) AS DOUBLE) AS score_with,
       CAST(coalesce(sum(score) FILTER (WHERE without), 0) AS DOUBLE) AS score_without
FROM scored GROUP BY 1, 2, 3;
