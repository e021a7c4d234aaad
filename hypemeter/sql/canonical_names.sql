SELECT line_no AS entity_id, split_part(line, ',', 1) AS name FROM alias_lines;
