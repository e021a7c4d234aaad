SELECT day, entity_id, term, weight, n, points FROM hits_v;
