SELECT db_id, object_id, index_id, index_name,
    CASE WHEN is_primary_key THEN 'primary_key' WHEN is_unique_constraint THEN 'unique_constraint'
        ELSE 'index' END AS index_role,
    key_list, included_list, full_list
FROM real_indexes JOIN user_objects USING (db_id, object_id)
WHERE kind IN ('U', 'V', 'TT')
