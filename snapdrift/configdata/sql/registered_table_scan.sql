SELECT db_id, schema_name, table_name, object_id, max_rows,
    if(object_id IS NULL, NULL, coalesce(n, 0)) AS n_rows,
    CASE WHEN object_id IS NULL THEN 'not_found' WHEN n_rows > max_rows THEN 'capped'
        ELSE 'exported' END AS status,
    if(status = 'exported', NULL, 'WARN') AS log_level
FROM (
    SELECT s.db_id, s.schema_name, table_name, max_rows, min(object_id) AS object_id
    FROM all_specs s
    JOIN active_sources USING (db_id)
    LEFT JOIN user_tables t ON t.db_id = s.db_id AND lower(t.schema_name) = lower(s.schema_name)
        AND lower(object_name) = lower(table_name)
    WHERE s.is_active
    GROUP BY ALL
)
LEFT JOIN (SELECT db_id, object_id, count(*) AS n FROM latest_rows GROUP BY ALL)
    USING (db_id, object_id)
