SELECT a.day, a.entity_id, a.name, a.score,
       (SELECT sum(b.score) FROM daily_v b WHERE b.entity_id = a.entity_id AND b.name = a.name
          AND b.day BETWEEN a.day - 6 AND a.day) / 7 AS avg7
FROM daily_v a;
