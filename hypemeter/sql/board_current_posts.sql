, versions AS (
  SELECT fields[1] AS post_no,
         CASE WHEN regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fields[2], '%Y-%m-%d') AS DATE) END AS day,
         fields[3] AS title, fields[4] AS body, fields[5:] AS extras, fetched_at, line
  FROM board_fields WHERE len(fields) >= 4
),
dated AS (SELECT * FROM versions WHERE day IS NOT NULL),
seen AS (
  SELECT post_no, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(DISTINCT line) AS n_versions
  FROM dated GROUP BY 1
),
latest AS (
  SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY post_no ORDER BY fetched_at DESC, line DESC) = 1
)
SELECT post_no, day, title, body, extras, first_fetched_at, last_fetched_at, n_versions
FROM latest JOIN seen USING (post_no);
