SELECT c.db_id, c.parent_id AS object_id, 'check' AS relation, c.object_id AS item_id,
    c.object_name AS item_name, c.definition AS item_text, c.is_disabled AS flag
FROM sys_objects c JOIN user_objects p ON p.db_id = c.db_id AND p.object_id = c.parent_id
WHERE c.kind = 'C' AND p.kind IN ('U', 'TT')
UNION ALL
SELECT db_id, object_id, 'property', column_id, property_name, property_value, NULL
FROM all_properties JOIN user_objects USING (db_id, object_id)
WHERE kind IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR')
UNION ALL
SELECT db_id, object_id, 'parameter', parameter_id, parameter_name, type_text, is_output
FROM (SELECT db_id, object_id, unnest(parameters, recursive := true)
    FROM user_objects WHERE kind IN ('P', 'FN', 'IF', 'TF'))
JOIN type_texts
    ON fields = struct_pack(type_name, type_schema, max_length, num_precision, num_scale)
WHERE parameter_id > 0
