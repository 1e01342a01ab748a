SELECT c.db_id, c.object_id, c.column_id, column_name,
    row_number() OVER (PARTITION BY c.db_id, c.object_id ORDER BY c.column_id)::INT AS position,
    c.type_text AS declared_type,
    if(user_type_id IS NULL, c.type_text, a.base_type_text) AS base_type,
    identity_info.start_value AS identity_start, computed_info.definition AS computed_text,
    default_info.definition AS default_text, property_value AS description
FROM all_columns c
JOIN user_objects o USING (db_id, object_id)
LEFT JOIN all_objects a ON a.db_id = c.db_id AND a.object_id = user_type_id
LEFT JOIN all_properties p ON p.db_id = c.db_id AND p.object_id = c.object_id
    AND p.column_id = c.column_id AND property_name = 'MS_Description'
WHERE o.kind IN ('U', 'V', 'IF', 'TF', 'TT')
