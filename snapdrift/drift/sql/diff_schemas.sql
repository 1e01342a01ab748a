WITH pairs AS (
    SELECT prod_db_id, test_db_id FROM twins
    WHERE prod_db_id IN (SELECT db_id FROM sys_objects)
        AND test_db_id IN (SELECT db_id FROM sys_objects)
),
table_pairs AS (
    SELECT prod_db_id, test_db_id, lower(dotted_name) AS table_key,
        min(object_id) FILTER (db_id = prod_db_id) AS prod_id,
        min(object_id) FILTER (db_id = test_db_id) AS test_id
    FROM (SELECT *, unnest([prod_db_id, test_db_id]) AS db_id FROM pairs)
    JOIN user_tables USING (db_id)
    GROUP BY ALL
),
column_pairs AS (
    SELECT prod_db_id, test_db_id, table_key, lower(column_name) AS column_key,
        arg_min(c, column_id) FILTER (db_id = prod_db_id) AS p,
        arg_min(c, column_id) FILTER (db_id = test_db_id) AS t
    FROM (
        SELECT *, unnest([prod_db_id, test_db_id]) AS db_id, unnest([prod_id, test_id]) AS object_id
        FROM table_pairs WHERE prod_id IS NOT NULL AND test_id IS NOT NULL
    )
    JOIN all_columns c USING (db_id, object_id)
    GROUP BY ALL
),
attributes AS (
    SELECT prod_db_id, test_db_id, table_key, column_key,
        unnest(['type', 'nullable', 'default', 'position']) AS change,
        unnest([p.type_text, p.is_nullable::VARCHAR, p.default_info.definition, prod_no::VARCHAR])
            AS prod_value,
        unnest([t.type_text, t.is_nullable::VARCHAR, t.default_info.definition, test_no::VARCHAR])
            AS test_value
    FROM (
        SELECT *,
            rank() OVER (PARTITION BY prod_db_id, test_db_id, table_key ORDER BY p.column_id)
                AS prod_no,
            rank() OVER (PARTITION BY prod_db_id, test_db_id, table_key ORDER BY t.column_id)
                AS test_no
        FROM column_pairs WHERE p IS NOT NULL AND t IS NOT NULL
    )
)
SELECT * FROM attributes WHERE prod_value IS DISTINCT FROM test_value
UNION ALL
SELECT prod_db_id, test_db_id, table_key, column_key, if(p IS NULL, 'added', 'dropped'), NULL, NULL
FROM column_pairs WHERE p IS NULL OR t IS NULL
UNION ALL
SELECT prod_db_id, test_db_id, table_key, '',
    if(prod_id IS NULL, 'table_added', 'table_dropped'), NULL, NULL
FROM table_pairs WHERE prod_id IS NULL OR test_id IS NULL
