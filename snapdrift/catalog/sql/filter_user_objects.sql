SELECT db_id, object_id, kind, schema_name, object_name FROM user_objects
WHERE kind IN ('U', 'TT', 'V', 'P', 'FN', 'IF', 'TF', 'TR', 'DT')
