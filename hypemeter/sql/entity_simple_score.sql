SELECT p.entity_id, c.name, p.rows * 1.0 + coalesce(h.pts, 0) AS score, 'news users' AS tag, DATE '2024-11-14' AS day
FROM (SELECT entity_id, count(*) AS rows FROM dictionary_v GROUP BY 1) p
LEFT JOIN (SELECT entity_id, sum(points) AS pts FROM hits_v WHERE day = DATE '2024-11-14' GROUP BY 1) h ON p.entity_id = h.entity_id
JOIN (SELECT line_no AS entity_id, split_part(line, ',', 1) AS name FROM alias_lines) c ON c.entity_id = p.entity_id
WHERE p.rows * 1.0 + coalesce(h.pts, 0) > 2.0;
