SELECT db_id, object_id, index_id,
    CASE WHEN index_type IN (1, 2) AND key_list IS NOT NULL THEN concat_ws(' ',
            'CREATE', if(is_unique, 'UNIQUE', NULL),
            if(index_type = 1, 'CLUSTERED', 'NONCLUSTERED'), target, '(' || key_list || ')',
            'INCLUDE (' || included_list || ')', 'WHERE ' || filter_definition,
            if(ignore_dup_key, 'WITH (IGNORE_DUP_KEY = ON)', NULL))
        WHEN index_type = 5 THEN 'CREATE CLUSTERED COLUMNSTORE ' || target
        WHEN index_type = 6 AND full_list IS NOT NULL THEN concat_ws(' ',
            'CREATE NONCLUSTERED COLUMNSTORE', target, '(' || full_list || ')',
            'WHERE ' || filter_definition)
    END AS statement,
    statement IS NOT NULL AS is_exported
FROM (
    SELECT i.*, format('INDEX {} ON {}', i.quoted_name, full_name) AS target
    FROM real_indexes i JOIN user_objects USING (db_id, object_id)
    WHERE kind IN ('U', 'V') AND NOT is_primary_key AND NOT is_unique_constraint
)
