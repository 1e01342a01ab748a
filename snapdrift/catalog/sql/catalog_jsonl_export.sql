WITH descriptions AS (SELECT * FROM all_properties WHERE property_name = 'MS_Description'),
column_lists AS (
    SELECT db_id, object_id, string_agg('{' || concat_ws(',',
        '"name":' || to_json(column_name), '"type":' || to_json(type_text),
        '"nullable":' || is_nullable, if(identity_info IS NULL, NULL, '"identity":true'),
        '"computed":' || to_json(computed_info.definition),
        '"default":' || to_json(default_info.definition),
        '"description":' || to_json(property_value)) || '}', ',' ORDER BY column_id) AS columns
    FROM all_columns LEFT JOIN descriptions USING (db_id, object_id, column_id)
    GROUP BY ALL
),
primary_keys AS (
    SELECT db_id, object_id, list(column_name ORDER BY key_ordinal, index_column_id) AS primary_key
    FROM primary_key_columns GROUP BY ALL
),
key_columns AS (
    SELECT db_id, object_id,
        list(parent_column ORDER BY ordinal) FILTER (parent_column IS NOT NULL) AS own,
        list(referenced_column ORDER BY ordinal) FILTER (referenced_column IS NOT NULL) AS other
    FROM foreign_key_pairs GROUP BY ALL
),
key_lists AS (
    SELECT f.db_id, f.parent_id AS object_id, string_agg('{' || concat_ws(',',
        '"name":' || to_json(f.object_name), '"columns":' || to_json(own),
        '"referencedTable":' || to_json(r.dotted_name), '"referencedColumns":' || to_json(other)
        ) || '}', ',' ORDER BY f.object_name, f.object_id) AS foreign_keys
    FROM sys_objects f
    LEFT JOIN key_columns USING (db_id, object_id)
    JOIN all_objects r ON r.db_id = f.db_id AND r.object_id = f.referenced_id
    WHERE f.kind = 'F'
    GROUP BY f.db_id, f.parent_id
),
parameter_lists AS (
    SELECT db_id, object_id, string_agg('{' || concat_ws(',',
        '"name":' || to_json(parameter_name), '"type":' || to_json(type_text),
        if(is_output, '"output":true', NULL)) || '}', ',' ORDER BY parameter_id) AS arguments
    FROM (SELECT db_id, object_id, unnest(parameters, recursive := true) FROM sys_objects)
    JOIN type_texts
        ON fields = struct_pack(type_name, type_schema, max_length, num_precision, num_scale)
    WHERE parameter_id > 0
    GROUP BY ALL
)
SELECT db_id, object_id,
    row_number() OVER (PARTITION BY db_id ORDER BY section, schema_name, object_name, object_id)
        AS line_no,
    '{' || concat_ws(',',
        '"type":' || to_json(label), '"schema":' || to_json(schema_name),
        '"name":' || to_json(object_name), '"file":' || to_json(o.sub_path),
        '"description":' || to_json(property_value), '"configData":' || to_json(t.sub_path),
        '"columns":[' || columns || ']', '"primaryKey":' || to_json(primary_key),
        '"foreignKeys":[' || foreign_keys || ']', '"parameters":[' || arguments || ']'
    ) || '}' AS record
FROM scripted_objects o
JOIN (VALUES ('U', 1, 'TABLE'), ('V', 2, 'VIEW'), ('P', 3, 'PROCEDURE'),
    ('FN', 4, 'SCALAR_FUNCTION'), ('IF', 4, 'INLINE_TABLE_FUNCTION'), ('TF', 4, 'TABLE_FUNCTION')
) k(kind, section, label) USING (kind)
LEFT JOIN (SELECT * FROM descriptions WHERE column_id = 0) USING (db_id, object_id)
LEFT JOIN config_tables t USING (db_id, object_id)
LEFT JOIN column_lists USING (db_id, object_id)
LEFT JOIN primary_keys USING (db_id, object_id)
LEFT JOIN key_lists USING (db_id, object_id)
LEFT JOIN parameter_lists USING (db_id, object_id)
