SELECT db_id, object_id, column_id, is_sensitive
FROM sys_columns SEMI JOIN user_tables USING (db_id, object_id)
