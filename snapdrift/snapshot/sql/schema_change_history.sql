WITH catalogs AS (
    SELECT server_id, scope_name, run_id, arg_min(text, file_path) AS text,
        lag(run_id) OVER (PARTITION BY server_id, scope_name ORDER BY run_id) AS earlier
    FROM delivered_files WHERE object_type = 'Catalog'
    GROUP BY server_id, scope_name, run_id
),
entries AS (
    SELECT server_id, scope_name, run_id, unnest(doc -> '$.columns[*]') AS entry,
        lower((doc ->> '$.schema') || '.' || (doc ->> '$.name')) AS table_key
    FROM (
        SELECT *, if(json_valid(line), line, 'null')::JSON AS doc
        FROM (SELECT server_id, scope_name, run_id, unnest(string_split(text, chr(10))) AS line
            FROM catalogs)
    )
    WHERE (doc ->> '$.type') = 'TABLE'
        AND json_type(doc, ['$.schema', '$.name', '$.columns']) = ['VARCHAR', 'VARCHAR', 'ARRAY']
),
types AS (
    SELECT server_id, scope_name, run_id, table_key, lower(entry ->> '$.name') AS column_key,
        min(entry ->> '$.type') AS type
    FROM entries WHERE json_type(entry, ['$.name', '$.type']) = ['VARCHAR', 'VARCHAR']
    GROUP BY ALL
),
compared AS (
    SELECT server_id, scope_name, c.run_id, table_key, column_key,
        min(type) FILTER (t.run_id = earlier) AS old_type,
        min(type) FILTER (t.run_id = c.run_id) AS new_type
    FROM catalogs c JOIN types t USING (server_id, scope_name)
    WHERE earlier IS NOT NULL
    GROUP BY ALL
)
SELECT server_id, scope_name, run_id, table_key, column_key,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
        ELSE 'retyped' END AS change,
    old_type, new_type
FROM compared WHERE old_type IS DISTINCT FROM new_type
