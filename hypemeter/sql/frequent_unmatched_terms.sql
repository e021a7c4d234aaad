SELECT day, term, n FROM merged_v
WHERE n >= 20 AND term NOT IN (SELECT term FROM dictionary_v);
