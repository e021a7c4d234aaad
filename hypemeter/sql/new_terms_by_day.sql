SELECT term, min(day) AS first_day, arg_min(n, day) AS first_n,
       count(*) AS n_days, CAST(sum(n) AS BIGINT) AS total_n
FROM merged_v GROUP BY term;
