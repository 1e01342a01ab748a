SELECT db_id, object_id, column_id, base AS base_type,
    CASE WHEN reason IS NULL THEN 'keep' WHEN reason = 'masked' THEN 'mask' ELSE 'drop' END
        AS action,
    reason,
    CASE WHEN action <> 'mask' THEN NULL
        WHEN base IN ('char', 'varchar', 'nchar', 'nvarchar', 'text', 'ntext', 'sysname') THEN '***'
        ELSE 'NULL' END AS mask_value,
    action <> 'drop' AND base NOT IN ('text', 'ntext', 'image', 'xml', 'geometry', 'geography')
        AS is_orderable
FROM (
    SELECT c.db_id, c.object_id, column_id, coalesce(a.base_type.type_name, c.type_name) AS base,
        CASE WHEN computed_info IS NOT NULL THEN 'computed' WHEN period_kind <> 0 THEN 'period'
            WHEN base IN ('timestamp', 'rowversion') THEN 'row_version'
            WHEN lower(column_name) IN excluded THEN 'excluded'
            WHEN lower(column_name) IN masked THEN 'masked' END AS reason
    FROM sys_columns c
    SEMI JOIN user_tables USING (db_id, object_id)
    LEFT JOIN config_tables USING (db_id, object_id)
    LEFT JOIN sys_objects a ON a.db_id = c.db_id AND a.object_id = user_type_id
)
