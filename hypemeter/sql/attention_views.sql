WITH
-- post lines split on their source's delimiter, trailing empty fields dropped
post_split AS (
  SELECT p.source, s.feed, p.line, p.fetched_at,
         CASE WHEN s.sep IS NULL THEN NULL
              WHEN p.line = '' THEN ['']
              ELSE string_split(p.line, s.sep) END AS raw
  FROM post_lines p LEFT JOIN feed_sources s ON p.source = s.source
),
post_fields AS (
  SELECT *, CASE WHEN raw IS NULL THEN NULL
                 WHEN len(raw) <= 1 THEN raw
                 ELSE raw[1:coalesce(list_max(list_transform(raw, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)]
            END AS fields
  FROM post_split
),
feed_posts_v AS (
  SELECT source, feed,
         CASE WHEN regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fields[3], '%Y-%m-%d') AS DATE) END AS day,
         fields[1] AS title, fields[2] AS body, fetched_at, line
  FROM post_fields WHERE feed IS NOT NULL AND len(fields) = 3
),
board_split AS (
  SELECT line, fetched_at, CASE WHEN line = '' THEN [''] ELSE string_split(line, ',') END AS raw
  FROM board_lines
),
board_fields AS (
  SELECT line, fetched_at,
         CASE WHEN len(raw) <= 1 THEN raw
              ELSE raw[1:coalesce(list_max(list_transform(raw, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)]
         END AS fields
  FROM board_split
),
board_posts_v AS (
  SELECT fields[1] AS post_no,
         CASE WHEN regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fields[2], '%Y-%m-%d') AS DATE) END AS day,
         fields[3] AS title, fields[4] AS body, fields[5:] AS extras, fetched_at, fields
  FROM board_fields WHERE len(fields) >= 4
),
dated_posts_v AS (
  SELECT feed, source, day, title, body FROM feed_posts_v WHERE day IS NOT NULL
  UNION ALL
  SELECT 'board', 'board', day, title, body FROM board_posts_v WHERE day IS NOT NULL
),
-- dictionary: aliases at weight 1.0, then weighted keywords of well-formed lines
alias_fields AS (
  SELECT line_no, CASE WHEN line = '' THEN [''] ELSE string_split(line, ',') END AS raw FROM alias_lines
),
alias_v AS (
  SELECT regexp_replace(a, '^[ \t\n\v\f\r]+', '') AS term, line_no AS entity_id, 1.0::DOUBLE AS weight
  FROM (SELECT line_no,
               unnest(CASE WHEN len(raw) <= 1 THEN raw
                           ELSE raw[1:coalesce(list_max(list_transform(raw, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)]
                      END) AS a
        FROM alias_fields)
),
keyword_split AS (
  SELECT line_no, line, CASE WHEN line = '' THEN [''] ELSE string_split(line, chr(9)) END AS raw FROM keyword_lines
),
keyword_fields AS (
  SELECT line_no, line,
         CASE WHEN len(raw) <= 1 THEN raw
              ELSE raw[1:coalesce(list_max(list_transform(raw, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)]
         END AS fields
  FROM keyword_split
),
keyword_parsed AS (
  SELECT line_no, line, fields,
         CASE WHEN regexp_full_match(regexp_replace(fields[2], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(fields[2], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS DOUBLE) END AS weight,
         CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS entity_id
  FROM keyword_fields
),
keyword_terms AS (
  SELECT entity_id, weight,
         CASE WHEN fields[1] = '' THEN [''] ELSE string_split(fields[1], ',') END AS raw
  FROM keyword_parsed
  WHERE len(fields) >= 3 AND weight IS NOT NULL AND entity_id IS NOT NULL
),
keyword_v AS (
  SELECT regexp_replace(t, '^[ \t\n\v\f\r]+', '') AS term, entity_id, weight
  FROM (SELECT entity_id, weight,
               unnest(CASE WHEN len(raw) <= 1 THEN raw
                           ELSE raw[1:coalesce(list_max(list_transform(raw, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)]
                      END) AS t
        FROM keyword_terms)
),
dictionary_v AS (
  SELECT term, entity_id, weight FROM alias_v
  UNION ALL
  SELECT term, entity_id, weight FROM keyword_v
),
-- Hangul nouns: a run equal to a dictionary term, or to a term plus one particle
particles AS (
  SELECT unnest(['', '은', '는', '이', '가', '을', '를', '의', '에', '에서', '도', '와', '과', '로', '으로', '만', '까지']) AS p
),
noun_lookup_v AS (
  SELECT term || p AS run, arg_max(term, length(term)) AS noun
  FROM (SELECT DISTINCT term FROM dictionary_v WHERE regexp_full_match(term, '[가-힣]+')) d, particles
  GROUP BY 1
),
runs_v AS (
  SELECT feed, source, day, unnest(regexp_extract_all(coalesce(title, '') || coalesce(body, ''), '[A-Za-zÀ-ÖØ-öø-ÿ]+|[가-힣]+')) AS run
  FROM dated_posts_v
),
tokens_v AS (
  SELECT feed, source, day, term, pos FROM (
    SELECT r.feed, r.source, r.day,
           CASE WHEN NOT regexp_matches(r.run, '^[가-힣]') THEN r.run
                WHEN l.noun IS NOT NULL THEN l.noun
                ELSE regexp_replace(r.run, '(에서|으로|까지|은|는|이|가|을|를|의|에|도|와|과|로|만)$', '') END AS term,
           CASE WHEN regexp_matches(r.run, '^[가-힣]') THEN 'Noun' ELSE 'Alpha' END AS pos
    FROM runs_v r LEFT JOIN noun_lookup_v l ON r.run = l.run)
  WHERE term <> ''
),
counts_v AS (
  SELECT feed, day, term, count(*) AS n FROM tokens_v
  GROUP BY 1, 2, 3 HAVING count(*) > 1 OR feed = 'board'
),
merged_v AS (
  SELECT day, lower(term) AS term, CAST(sum(n) AS BIGINT) AS n FROM counts_v GROUP BY 1, 2
),
hits_v AS (
  SELECT m.day, d.entity_id, d.term, d.weight, m.n, m.n * d.weight AS points
  FROM merged_v m JOIN dictionary_v d ON m.term = d.term
),
folded_hits AS (
  SELECT m.day, d.entity_id, d.term, d.weight, m.n, m.n * d.weight AS points
  FROM merged_v m JOIN (SELECT lower(term) AS term, entity_id, weight FROM dictionary_v) d ON m.term = d.term
),
-- charts: readable lines, store chart cut to its top 15
chart_split AS (
  SELECT chart, line, CASE WHEN line = '' THEN [''] ELSE string_split(line, ',') END AS raw FROM chart_lines
),
chart_fields AS (
  SELECT chart, line,
         CASE WHEN len(raw) <= 1 THEN raw
              ELSE raw[1:coalesce(list_max(list_transform(raw, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)]
         END AS fields
  FROM chart_split
),
chart_parsed AS (
  SELECT chart, line,
         CASE WHEN regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fields[1], '%Y-%m-%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(regexp_replace(fields[2], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(fields[2], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS DOUBLE) END AS rank,
         fields[3] AS title, len(fields) AS n_fields
  FROM chart_fields
),
charts_v AS (
  SELECT chart, day, rank, title FROM chart_parsed
  WHERE n_fields >= 3 AND day IS NOT NULL AND (chart <> 'store_top50' OR rank <= 15)
),
-- labels: distinct (entity_id, name) of well-formed lines
label_split AS (
  SELECT line_no, CASE WHEN line = '' THEN [''] ELSE string_split(line, chr(9)) END AS raw FROM label_lines
),
label_fields AS (
  SELECT line_no,
         CASE WHEN len(raw) <= 1 THEN raw
              ELSE raw[1:coalesce(list_max(list_transform(raw, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)]
         END AS fields
  FROM label_split
),
labels_v AS (
  SELECT DISTINCT CAST(fields[2] AS BIGINT) AS entity_id, fields[1] AS name FROM label_fields
  WHERE len(fields) >= 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
),
-- scores: pairwise corroboration, exactly as first specified
mention_v AS (
  SELECT day, entity_id, sum(pts) AS score FROM (
    SELECT day, entity_id, points AS pts FROM hits_v WHERE weight = 1
    UNION ALL
    SELECT day, entity_id, min(points) FROM hits_v h
    WHERE weight < 1
      AND (SELECT count(*) FROM hits_v o WHERE o.day = h.day AND o.entity_id = h.entity_id) > 1
    GROUP BY day, entity_id, weight)
  GROUP BY 1, 2
),
title_mean_v AS (
  SELECT c.day, d.entity_id, d.term, avg(c.rank) AS mean_rank
  FROM charts_v c JOIN (SELECT DISTINCT term, entity_id FROM dictionary_v) d ON c.title = d.term
  GROUP BY 1, 2, 3
),
chart_score_v AS (
  SELECT day, entity_id, sum(100.0 / mean_rank) AS score FROM title_mean_v
  WHERE mean_rank IS NOT NULL AND mean_rank <> 0 GROUP BY 1, 2
),
daily_v AS (
  SELECT p.day, p.entity_id, l.name, sum(p.score) AS score
  FROM (SELECT day, entity_id, score FROM mention_v UNION ALL SELECT day, entity_id, score FROM chart_score_v) p
  JOIN labels_v l ON p.entity_id = l.entity_id
  GROUP BY 1, 2, 3
)
