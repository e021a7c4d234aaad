SELECT source, count(*) AS n_lines,
       count(*) FILTER (WHERE feed IS NOT NULL AND len(fields) = 3
                        AND regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_strptime(fields[3], '%Y-%m-%d') IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE feed IS NOT NULL AND len(fields) <> 3) AS n_bad_fields,
       count(*) FILTER (WHERE feed IS NOT NULL AND len(fields) = 3
                        AND NOT coalesce(regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                         AND try_strptime(fields[3], '%Y-%m-%d') IS NOT NULL, false)) AS n_bad_day,
       count(*) - count(DISTINCT line) AS n_repeats,
       count(*) FILTER (WHERE fetched_at IS NULL) AS n_no_fetch
FROM post_fields
GROUP BY source;
