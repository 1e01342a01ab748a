SELECT table_name, ordinal_position::INT AS column_id, column_name,
    CASE WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'VARCHAR' THEN 'string'
        WHEN data_type = 'FLOAT[]' THEN 'array<float>'
        WHEN starts_with(data_type, 'TIMESTAMP') THEN 'timestamp'
        ELSE lower(data_type) END AS data_type,
    n_rows
FROM information_schema.columns JOIN lake_sizes USING (table_name)
