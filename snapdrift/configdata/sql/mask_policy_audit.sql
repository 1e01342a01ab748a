WITH names AS (
    SELECT db_id, object_id, column_key,
        count(*) FILTER (place = 'mask') AS n_masked, bool_or(place = 'exclude') AS is_excluded,
        bool_or(place = 'order') AS is_ordered, bool_or(place = 'table') AS is_known,
        bool_or(is_sensitive) AS is_sensitive
    FROM (
        SELECT db_id, object_id, 'table' AS place, lower(column_name) AS column_key, is_sensitive
        FROM sys_columns SEMI JOIN config_tables USING (db_id, object_id)
        UNION ALL SELECT db_id, object_id, 'mask', unnest(masked), NULL FROM config_tables
        UNION ALL SELECT db_id, object_id, 'exclude', unnest(excluded), NULL FROM config_tables
        UNION ALL SELECT db_id, object_id, 'order', unnest(ordered), NULL FROM config_tables
    )
    GROUP BY db_id, object_id, column_key
)
SELECT db_id, object_id, unnest(list_distinct([
    if(n_masked > 0 AND NOT is_known, 'unknown_mask', NULL),
    if(is_excluded AND NOT is_known, 'unknown_exclude', NULL),
    if(is_ordered AND NOT is_known, 'unknown_order', NULL),
    if(n_masked > 1, 'repeated_mask', NULL),
    if(n_masked > 0 AND is_excluded, 'masked_and_excluded', NULL),
    if(is_ordered AND (n_masked > 0 OR is_excluded), 'sorted_by_hidden', NULL),
    if(is_sensitive AND n_masked = 0 AND NOT is_excluded, 'sensitive_in_clear', NULL)
])) AS finding, column_key
FROM names
