WITH wanted AS (
    SELECT s.db_id, w.* FROM latest_requests w
    JOIN sources s ON s.server_id = w.server_id AND lower(database_name) = entry_key
    WHERE target = 'table_spec'
)
SELECT coalesce(s.db_id, w.db_id) AS db_id,
    coalesce(s.schema_name, w.schema_name) AS schema_name,
    coalesce(s.table_name, w.table_name) AS table_name,
    coalesce(s.is_active, true) AS is_active,
    if(request_id IS NULL, s.order_by, w.order_by) AS order_by,
    if(request_id IS NULL, s.exclude_columns, w.exclude_columns) AS exclude_columns,
    if(request_id IS NULL, s.mask_columns, w.mask_columns) AS mask_columns,
    if(request_id IS NULL, s.description, w.description) AS description,
    CASE WHEN request_id IS NULL THEN 'untouched' WHEN s.db_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS change
FROM all_specs s
FULL JOIN wanted w ON w.db_id = s.db_id AND lower(w.schema_name) = lower(s.schema_name)
    AND lower(w.table_name) = lower(s.table_name)
