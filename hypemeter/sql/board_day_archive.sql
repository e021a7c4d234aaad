SELECT DATE '2024-11-14' AS day, array_to_string(fields, ', ') AS record
FROM board_fields WHERE len(fields) >= 4 AND fields[2] = '2024-11-14';
