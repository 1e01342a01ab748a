WITH cells AS (
    SELECT table_name, key AS column_name, nullif(value::VARCHAR, 'null') AS value,
        CASE WHEN key IN ('props', 'n_chars') THEN 'drop'
            WHEN key IN ('c_name', 'c_acctbal', 'user_id') THEN 'mask' ELSE 'keep' END AS action
    FROM (
        SELECT 'customer' AS table_name, to_json(t) AS fields FROM customer t
        UNION ALL SELECT 'orders', to_json(t) FROM orders t
        UNION ALL SELECT 'events', to_json(t) FROM events t
        UNION ALL SELECT 'documents', to_json(t) FROM documents t
        UNION ALL SELECT 'embeddings', to_json(t) FROM embeddings t
    ), json_each(fields)
)
SELECT table_name, column_name, action,
    if(action = 'drop', NULL, count(*)) AS n_rows,
    if(action = 'drop', NULL, count(*) - count(shown)) AS n_null,
    if(action = 'drop', NULL, count(DISTINCT shown)) AS n_distinct
FROM (
    SELECT *,
        CASE WHEN column_name = 'c_name' THEN '***' WHEN action = 'keep' THEN value END AS shown
    FROM cells
)
GROUP BY table_name, column_name, action
