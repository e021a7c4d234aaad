SELECT t.day, a.entity_id, count(DISTINCT t.source) AS n_sources, count(DISTINCT t.feed) AS n_feeds,
       CAST(count(*) AS BIGINT) AS mentions
FROM tokens_v t
JOIN (SELECT DISTINCT term, entity_id FROM dictionary_v WHERE weight = 1) a ON lower(t.term) = a.term
GROUP BY 1, 2;
