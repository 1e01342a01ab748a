WITH indexes AS (
    SELECT db_id, object_id, index_id FROM real_indexes JOIN user_objects USING (db_id, object_id)
    WHERE kind IN ('U', 'V', 'TT')
),
keys AS (
    SELECT f.db_id, f.object_id FROM user_objects f
    JOIN user_tables p ON p.db_id = f.db_id AND p.object_id = f.parent_id
    JOIN sys_objects r ON r.db_id = f.db_id AND r.object_id = f.referenced_id
    WHERE f.kind = 'F'
)
SELECT db_id, relation, count(*) AS n_rows
FROM (
    SELECT db_id, 'schemas' AS relation FROM user_objects WHERE kind = 'SC'
    UNION ALL SELECT db_id, 'types' FROM user_objects WHERE kind IN ('AT', 'TT')
    UNION ALL SELECT db_id, 'sequences' FROM user_objects WHERE kind = 'SO'
    UNION ALL SELECT db_id, 'synonyms' FROM user_objects WHERE kind = 'SN'
    UNION ALL SELECT db_id, 'objects' FROM user_objects
        WHERE kind IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR', 'DT')
    UNION ALL SELECT db_id, 'columns' FROM sys_columns JOIN user_objects USING (db_id, object_id)
        WHERE kind IN ('U', 'V', 'IF', 'TF', 'TT')
    UNION ALL SELECT db_id, 'indexes' FROM indexes
    UNION ALL SELECT db_id, 'index_columns' FROM indexes NATURAL JOIN index_entries
    UNION ALL SELECT db_id, 'foreign_keys' FROM keys
    UNION ALL SELECT db_id, 'foreign_key_columns' FROM keys NATURAL JOIN foreign_key_pairs
    UNION ALL SELECT c.db_id, 'checks' FROM user_objects c
        JOIN user_objects p ON p.db_id = c.db_id AND p.object_id = c.parent_id
        WHERE c.kind = 'C' AND p.kind IN ('U', 'TT')
    UNION ALL SELECT db_id, 'properties' FROM all_properties
        JOIN user_objects USING (db_id, object_id)
        WHERE kind IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR')
    UNION ALL SELECT db_id, 'parameters'
        FROM (SELECT db_id, kind, unnest(parameters) AS entry FROM user_objects)
        WHERE kind IN ('P', 'FN', 'IF', 'TF') AND entry.parameter_id > 0
)
GROUP BY ALL
