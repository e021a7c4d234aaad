, posts AS (
  SELECT row_number() OVER () AS post, title, body
  FROM (SELECT DISTINCT feed, day, title, body FROM dated_posts_v)
),
runs AS (
  SELECT post, unnest(regexp_extract_all(coalesce(title, '') || coalesce(body, ''), '[A-Za-zÀ-ÖØ-öø-ÿ]+|[가-힣]+')) AS run
  FROM posts
),
post_terms AS (
  SELECT DISTINCT post, lower(term) AS term FROM (
    SELECT post,
           CASE WHEN NOT regexp_matches(r.run, '^[가-힣]') THEN r.run
                WHEN l.noun IS NOT NULL THEN l.noun
                ELSE regexp_replace(r.run, '(에서|으로|까지|은|는|이|가|을|를|의|에|도|와|과|로|만)$', '') END AS term
    FROM runs r LEFT JOIN noun_lookup_v l ON r.run = l.run)
  WHERE term <> ''
),
names AS (
  SELECT term, min(entity_id) AS entity_id FROM dictionary_v
  GROUP BY term HAVING count(DISTINCT entity_id) = 1 AND bool_or(weight = 1)
),
named AS (SELECT DISTINCT post, entity_id FROM post_terms JOIN names USING (term)),
with_term AS (SELECT term, count(*) AS t FROM post_terms GROUP BY 1),
with_entity AS (SELECT entity_id, count(*) AS e FROM named GROUP BY 1),
pairs AS (SELECT entity_id, term, count(*) AS n_posts FROM named JOIN post_terms USING (post) GROUP BY 1, 2)
SELECT entity_id, term, n_posts, n_posts * (SELECT count(*) FROM posts)::DOUBLE / (e * t) AS lift
FROM pairs JOIN with_term USING (term) JOIN with_entity USING (entity_id)
WHERE n_posts >= 5 AND n_posts * (SELECT count(*) FROM posts)::DOUBLE / (e * t) >= 3
  AND NOT EXISTS (SELECT 1 FROM dictionary_v d WHERE d.entity_id = pairs.entity_id AND d.term = pairs.term);
