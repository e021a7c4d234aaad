SELECT 'keyword' AS file, line_no, line,
       CASE WHEN len(fields) < 3 THEN 'fields' WHEN weight IS NULL THEN 'weight' ELSE 'id' END AS reason
FROM keyword_parsed WHERE len(fields) < 3 OR weight IS NULL OR entity_id IS NULL
UNION ALL
SELECT 'label', l.line_no, l.line,
       CASE WHEN len(f.fields) < 2 THEN 'fields' ELSE 'id' END
FROM label_lines l JOIN label_fields f ON l.line_no = f.line_no
WHERE len(f.fields) < 2 OR NOT regexp_full_match(f.fields[2], '[+-]?[0-9]+');
