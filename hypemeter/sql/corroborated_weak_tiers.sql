SELECT day, entity_id, weight, min(points) AS min_points FROM hits_v h
WHERE weight < 1 AND (SELECT count(*) FROM hits_v o WHERE o.day = h.day AND o.entity_id = h.entity_id) >= 2
GROUP BY 1, 2, 3;
