SELECT db_id, rule, count(*) AS n_breaches, min(object_id) AS first_object_id
FROM (
    SELECT db_id, object_id, 'column_without_object' AS rule
    FROM sys_columns ANTI JOIN sys_objects USING (db_id, object_id)
    UNION ALL
    SELECT db_id, object_id, 'index_without_object'
    FROM sys_indexes ANTI JOIN sys_objects USING (db_id, object_id)
    UNION ALL
    SELECT db_id, object_id, rule
    FROM (
        SELECT db_id, object_id, 'parent_missing' AS rule, parent_id AS other_id FROM sys_objects
        UNION ALL SELECT db_id, object_id, 'history_missing', history_id FROM sys_objects
        UNION ALL SELECT db_id, object_id, 'target_missing', referenced_id FROM sys_objects
        UNION ALL SELECT db_id, object_id, 'alias_missing', user_type_id FROM sys_columns
    ) l ANTI JOIN sys_objects o ON o.db_id = l.db_id AND o.object_id = other_id
    WHERE other_id IS NOT NULL
    UNION ALL
    SELECT db_id, object_id, 'index_column_missing'
    FROM (SELECT db_id, object_id, unnest(index_columns, recursive := true) FROM sys_indexes)
    ANTI JOIN sys_columns USING (db_id, object_id, column_id)
    UNION ALL
    SELECT db_id, object_id, 'property_column_missing'
    FROM all_properties ANTI JOIN sys_columns USING (db_id, object_id, column_id)
    WHERE column_id > 0
    UNION ALL
    SELECT db_id, object_id, 'fk_column_missing' FROM foreign_key_pairs
    WHERE parent_column IS NULL OR referenced_column IS NULL
)
GROUP BY ALL
