SELECT p.feed, p.day, p.n_posts, coalesce(t.n_terms, 0) AS n_terms, coalesce(t.n_distinct, 0) AS n_distinct
FROM (SELECT feed, day, count(*) AS n_posts FROM dated_posts_v GROUP BY 1, 2) p
LEFT JOIN (SELECT feed, day, count(*) AS n_terms, count(DISTINCT term) AS n_distinct FROM tokens_v GROUP BY 1, 2) t
  ON p.feed = t.feed AND p.day = t.day;
