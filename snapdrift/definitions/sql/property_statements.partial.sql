SELECT db_id, object_id,
    row_number() OVER (PARTITION BY db_id, object_id ORDER BY column_id, property_name)::INT
        AS position,
    property_name, property_value,
    if(kind = 'TR', parent_schema, schema_name) AS level0_name,
    CASE WHEN kind IN ('U', 'TR') THEN 'TABLE' WHEN kind = 'V' THEN 'VIEW'
        WHEN kind = 'P' THEN 'PROCEDURE' ELSE 'FUNCTION' END AS level1_type,
    if(kind = 'TR', parent_name, object_name) AS level1_name,
    CASE WHEN kind = 'TR' THEN 'TRIGGER' WHEN column_id <> 0 THEN 'COLUMN' END AS level2_type,
    CASE WHEN kind = 'TR' THEN object_name WHEN column_id <> 0 THEN column_name END AS level2_name
FROM all_properties
JOIN scripted_objects USING (db_id, object_id)
LEFT JOIN sys_columns USING (db_id, object_id, column_id)
WHERE kind IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR') AND (column_id = 0 OR column_name IS NOT NULL)
