SELECT feed, day, term || ', ' || CAST(CAST(n AS DOUBLE) AS VARCHAR) AS line FROM counts_v;
