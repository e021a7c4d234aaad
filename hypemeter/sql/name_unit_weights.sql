SELECT line AS term, 1 AS weight FROM alias_lines;
