SELECT db_id, object_id, s.captured_on, entry_no, entry_key,
    count(*) FILTER (r.captured_on = earlier) AS n_before,
    count(*) FILTER (r.captured_on = s.captured_on) AS n_after
FROM capture_steps s JOIN config_rows r USING (db_id, object_id)
GROUP BY db_id, object_id, s.captured_on, entry_no, entry_key, text_value, amount, ratio,
    is_enabled, valid_from, changed_at, row_guid, payload, secret
HAVING n_before <> n_after
