SELECT node AS entity_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size
FROM (
  SELECT node, min(reach) AS cluster_id
  FROM (
    WITH RECURSIVE links(a, b) AS (
      SELECT DISTINCT x.entity_id, y.entity_id
      FROM dictionary_v x JOIN dictionary_v y ON x.term = y.term
      WHERE x.term <> ''
    ),
    walk(node, reach) AS (
      SELECT DISTINCT entity_id, entity_id FROM dictionary_v
      UNION
      SELECT w.node, l.b FROM walk w JOIN links l ON w.reach = l.a
    )
    SELECT node, reach FROM walk)
  GROUP BY node);
