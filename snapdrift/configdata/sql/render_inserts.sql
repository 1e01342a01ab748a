SELECT db_id, object_id, format('INSERT INTO {} ({}) VALUES ({});',
    full_name,
    array_to_string(['[' || name || ']' FOR name IN exported], ', '),
    array_to_string([
        CASE WHEN name NOT IN masked THEN literals[list_position(value_columns, name)]
            WHEN name IN ('entry_key', 'text_value', 'secret') THEN 'N''***''' ELSE 'NULL' END
        FOR name IN exported], ', ')) AS line
FROM literal_rows JOIN config_tables USING (db_id, object_id)
QUALIFY captured_on = max(captured_on) OVER (PARTITION BY db_id, object_id)
