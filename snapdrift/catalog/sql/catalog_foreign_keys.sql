SELECT f.db_id, f.object_id AS fk_id, ordinal,
    if(f.is_system_named, NULL, f.object_name) AS fk_name,
    p.dotted_name AS parent_table, parent_column, r.dotted_name AS referenced_table,
    referenced_column, same_type, f.fk_info.delete_action, f.fk_info.update_action
FROM sys_objects f
JOIN foreign_key_pairs USING (db_id, object_id)
JOIN user_tables p ON p.db_id = f.db_id AND p.object_id = f.parent_id
JOIN all_objects r ON r.db_id = f.db_id AND r.object_id = f.referenced_id
WHERE f.kind = 'F'
