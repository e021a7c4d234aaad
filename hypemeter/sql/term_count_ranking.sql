SELECT feed, day, term, n,
       CAST(rank() OVER (PARTITION BY feed, day ORDER BY n DESC) AS INTEGER) AS position
FROM counts_v;
