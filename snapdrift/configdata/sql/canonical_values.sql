SELECT db_id, object_id, captured_on, literals[1] AS entry_no, literals[2] AS entry_key,
    literals[3] AS text_value, literals[4] AS amount, literals[5] AS ratio,
    literals[6] AS is_enabled, literals[7] AS valid_from, literals[8] AS changed_at,
    literals[9] AS row_guid, literals[10] AS payload
FROM literal_rows
