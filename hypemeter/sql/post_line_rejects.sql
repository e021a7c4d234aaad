SELECT source, line, fetched_at,
       CASE WHEN feed IS NULL THEN 'source' WHEN len(fields) <> 3 THEN 'fields' ELSE 'day' END AS reason,
       CASE WHEN feed IS NULL THEN NULL ELSE CAST(len(fields) AS INTEGER) END AS n_fields
FROM post_fields
WHERE feed IS NULL OR len(fields) <> 3
   OR NOT coalesce(regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(fields[3], '%Y-%m-%d') IS NOT NULL, false);
