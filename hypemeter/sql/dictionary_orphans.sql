SELECT DISTINCT entity_id, 'no_alias' AS issue FROM (
  SELECT entity_id FROM keyword_v UNION ALL SELECT entity_id FROM labels_v)
WHERE entity_id NOT IN (SELECT line_no FROM alias_lines)
UNION
SELECT line_no, 'no_label' FROM alias_lines WHERE line_no NOT IN (SELECT entity_id FROM labels_v)
UNION
SELECT line_no, 'blank_alias' FROM alias_lines WHERE regexp_full_match(line, '[ \t\n\v\f\r]*');
