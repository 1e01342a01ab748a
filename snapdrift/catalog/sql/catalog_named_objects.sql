SELECT CASE kind WHEN 'SC' THEN 'schemas' WHEN 'SO' THEN 'sequences' WHEN 'SN' THEN 'synonyms'
        ELSE 'types' END AS relation,
    db_id, object_id, object_name,
    if(kind = 'SC', owner_name, NULL) AS owner_name,
    if(kind = 'SC', NULL, schema_name) AS schema_name,
    if(kind IN ('AT', 'TT'), kind = 'TT', NULL) AS is_table_type,
    if(kind IN ('AT', 'TT', 'SO'), base_type_text, NULL) AS base_type,
    if(kind = 'AT', definition = 'NULL', NULL) AS is_nullable,
    unnest(if(kind = 'SO', sequence_info, NULL)),
    if(kind = 'SN', definition, NULL) AS target
FROM user_objects WHERE kind IN ('SC', 'AT', 'TT', 'SO', 'SN')
