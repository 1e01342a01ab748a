SELECT db_id, object_id, captured_on, count(*) AS n_rows, 0::BIGINT AS n_lost, 0::BIGINT AS n_extra,
    count(*) - count(text_value) AS n_null_text,
    coalesce(sum(length(text_value)), 0)::BIGINT AS text_chars,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    max(ratio) FILTER (isfinite(ratio)) AS max_ratio, max(amount) AS max_amount,
    max(changed_at) AS max_changed_at
FROM config_rows
GROUP BY db_id, object_id, captured_on
