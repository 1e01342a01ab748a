SELECT db_id, object_id, position, line,
    if(kind = 'U', 'ALTER TABLE ' || full_name || ' NOCHECK CONSTRAINT ' || disabled_name, NULL)
        AS disable_statement
FROM constraint_lines JOIN user_objects USING (db_id, object_id)
WHERE kind IN ('U', 'TT')
