WITH bodies AS (
    SELECT db_id, object_id, count(*)::INT AS n_lines,
        string_agg('    ' || line, e',\r\n' ORDER BY part, position) AS body
    FROM (
        SELECT db_id, object_id, 1 AS part, column_id AS position, line FROM column_lines
        UNION ALL
        SELECT db_id, object_id, 2, 0, format('PERIOD FOR SYSTEM_TIME ({}, {})',
            arg_min(c.quoted_name, column_id) FILTER (period_kind = 1),
            arg_min(c.quoted_name, column_id) FILTER (period_kind = 2))
        FROM all_columns c JOIN user_tables USING (db_id, object_id)
        WHERE history_id IS NOT NULL
        GROUP BY db_id, object_id
        UNION ALL
        SELECT db_id, object_id, 3, position, line FROM constraint_lines
    )
    WHERE line IS NOT NULL
    GROUP BY db_id, object_id HAVING min(part) = 1
)
SELECT o.db_id, o.object_id, n_lines,
    concat_ws(e'\r\n',
        format(if(o.kind = 'U', 'CREATE TABLE {}', 'CREATE TYPE {} AS TABLE'), o.full_name),
        '(', body, ')',
        format('WITH (SYSTEM_VERSIONING = ON (HISTORY_TABLE = {}))', h.full_name)) AS statement
FROM user_objects o
JOIN bodies USING (db_id, object_id)
LEFT JOIN all_objects h ON h.db_id = o.db_id AND h.object_id = o.history_id AND o.kind = 'U'
WHERE o.kind IN ('U', 'TT')
