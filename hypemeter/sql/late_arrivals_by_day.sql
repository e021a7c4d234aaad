SELECT source, day, count(*) AS n_lines,
       count(*) FILTER (WHERE fetched_at >= CAST(day + INTERVAL 3 DAY AS TIMESTAMP)) AS n_late,
       max(fetched_at) AS last_fetched_at
FROM (SELECT source, day, fetched_at FROM feed_posts_v
      UNION ALL SELECT 'board', day, fetched_at FROM board_posts_v)
WHERE day IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE fetched_at >= CAST(day + INTERVAL 3 DAY AS TIMESTAMP)) > 0;
