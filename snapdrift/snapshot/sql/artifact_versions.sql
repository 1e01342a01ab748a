WITH stretches AS (
    SELECT server_id, scope_name, file_path, text, min(run_id) AS from_run_id,
        last(next_run_id ORDER BY run_id) AS to_run_id
    FROM (
        SELECT *, delivery_no - row_number() OVER (
            PARTITION BY server_id, scope_name, file_path, text ORDER BY run_id) AS stretch
        FROM delivered_files NATURAL JOIN delivery_runs
    )
    GROUP BY server_id, scope_name, file_path, text, stretch
)
SELECT s.server_id, s.scope_name, s.file_path,
    row_number() OVER (
        PARTITION BY s.server_id, s.scope_name, s.file_path ORDER BY from_run_id
    )::INT AS version_no,
    from_run_id, to_run_id,
    CASE WHEN n.run_id IS NOT NULL THEN 'changed' WHEN to_run_id IS NOT NULL THEN 'removed' END
        AS ended_by,
    sha256(s.text) AS text_hash
FROM stretches s
LEFT JOIN delivered_files n ON n.server_id = s.server_id AND n.scope_name = s.scope_name
    AND n.file_path = s.file_path AND n.run_id = to_run_id
