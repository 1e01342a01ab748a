WITH old AS (
    SELECT server_id, scope_name, next_run_id AS run_id, file_path, text AS old_text
    FROM delivered_files NATURAL JOIN delivery_runs
)
SELECT server_id, scope_name, run_id, previous_run_id,
    count(*) FILTER (old_text IS NULL) AS n_added, count(*) FILTER (text IS NULL) AS n_removed,
    count(*) FILTER (text <> old_text) AS n_changed, count(*) FILTER (text = old_text) AS n_same
FROM (SELECT * FROM delivered_files FULL JOIN old USING (server_id, scope_name, run_id, file_path))
NATURAL JOIN delivery_runs
GROUP BY ALL
