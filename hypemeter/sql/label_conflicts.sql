SELECT entity_id, list_sort(list(DISTINCT name)) AS names, CAST(count(DISTINCT name) AS INTEGER) AS n
FROM labels_v GROUP BY entity_id HAVING count(DISTINCT name) >= 2;
