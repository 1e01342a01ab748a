SELECT c.* FROM column_lines c JOIN user_objects USING (db_id, object_id) WHERE kind IN ('U', 'TT')
