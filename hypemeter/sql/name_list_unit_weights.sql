SELECT unnest(CASE WHEN len(raw) <= 1 THEN raw
            ELSE raw[1:coalesce(list_max(list_transform(raw, lambda x, i: CASE WHEN x <> '' THEN i END)), 0)] END) AS term,
       1 AS weight
FROM alias_fields;
