WITH entries AS (
    SELECT db_id, object_id, captured_on, entry_no, count(*) AS n, any_value(r) AS r
    FROM config_rows r GROUP BY db_id, object_id, captured_on, entry_no
),
old AS (
    SELECT s.db_id, s.object_id, s.captured_on, [entry_no] AS key, n, r
    FROM capture_steps s
    JOIN entries e ON e.db_id = s.db_id AND e.object_id = s.object_id AND e.captured_on = earlier
),
new AS (
    SELECT db_id, object_id, captured_on, [entry_no] AS key, n, r
    FROM capture_steps JOIN entries USING (db_id, object_id, captured_on)
),
compared AS (
    SELECT db_id, object_id, captured_on, key[1] AS entry_no,
        concat_ws(',',
            if(old.r.entry_key IS DISTINCT FROM new.r.entry_key, 'entry_key', NULL),
            if(old.r.text_value IS DISTINCT FROM new.r.text_value, 'text_value', NULL),
            if(old.r.amount IS DISTINCT FROM new.r.amount, 'amount', NULL),
            if(old.r.ratio IS DISTINCT FROM new.r.ratio, 'ratio', NULL),
            if(old.r.is_enabled IS DISTINCT FROM new.r.is_enabled, 'is_enabled', NULL),
            if(old.r.valid_from IS DISTINCT FROM new.r.valid_from, 'valid_from', NULL),
            if(old.r.changed_at IS DISTINCT FROM new.r.changed_at, 'changed_at', NULL),
            if(old.r.row_guid IS DISTINCT FROM new.r.row_guid, 'row_guid', NULL),
            if(old.r.payload IS DISTINCT FROM new.r.payload, 'payload', NULL),
            if(old.r.secret IS DISTINCT FROM new.r.secret, 'secret', NULL)) AS differing,
        CASE WHEN old.n > 1 OR new.n > 1 THEN 'ambiguous' WHEN old.n IS NULL THEN 'added'
            WHEN new.n IS NULL THEN 'removed' WHEN differing <> '' THEN 'changed' END AS change
    FROM old FULL JOIN new USING (db_id, object_id, captured_on, key)
)
SELECT db_id, object_id, captured_on, entry_no, change,
    if(change = 'changed', differing, NULL) AS changed_columns
FROM compared WHERE change IS NOT NULL
