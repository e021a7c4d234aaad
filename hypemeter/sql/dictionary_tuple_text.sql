SELECT '(' || term || ',' || CAST(entity_id AS VARCHAR) || ',' || CAST(weight AS VARCHAR) || ')' AS line FROM dictionary_v;
