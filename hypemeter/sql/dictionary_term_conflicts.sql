SELECT term, list_sort(list(DISTINCT entity_id)) AS entity_ids,
       CAST(count(DISTINCT entity_id) AS INTEGER) AS n_entities, min(weight) AS min_weight, max(weight) AS max_weight
FROM dictionary_v GROUP BY term HAVING count(DISTINCT entity_id) >= 2;
