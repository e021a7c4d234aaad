SELECT chart, count(*) AS n_lines,
       count(*) FILTER (WHERE NOT (n_fields >= 3 AND day IS NOT NULL)) AS n_bad,
       count(*) FILTER (WHERE n_fields >= 3 AND day IS NOT NULL AND rank IS NULL) AS n_no_rank,
       count(*) - count(DISTINCT line) AS n_repeats,
       coalesce((SELECT count(*) FROM (SELECT day, rank FROM chart_parsed t
                  WHERE t.chart = p.chart AND t.n_fields >= 3 AND t.day IS NOT NULL AND t.rank IS NOT NULL
                  GROUP BY day, rank HAVING count(DISTINCT title) >= 2)), 0) AS n_ties,
       count(DISTINCT day) FILTER (WHERE n_fields >= 3 AND day IS NOT NULL) AS n_days
FROM chart_parsed p GROUP BY chart;
