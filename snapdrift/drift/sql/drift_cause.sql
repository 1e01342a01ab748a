WITH drifted AS (
    SELECT f.server_id, f.scope_name, f.file_path, count(r.text) > 0 AS is_stored,
        count(e.run_id) > 0 AS has_history, max(e.run_id) FILTER (e.text = r.text) AS stored_run_id
    FROM (SELECT * FROM snapshot_files ANTI JOIN stored_files USING (path_key, text)) f
    LEFT JOIN stored_files r USING (path_key)
    LEFT JOIN delivered_files e ON e.server_id = f.server_id AND e.scope_name = f.scope_name
        AND e.file_path = f.file_path AND e.run_id < f.run_id
    GROUP BY ALL
)
SELECT server_id, scope_name, file_path,
    CASE WHEN is_stored THEN if(stored_run_id IS NULL, 'edited', 'behind')
        ELSE if(has_history, 'removed', 'unpublished') END AS cause,
    stored_run_id,
    nullif((SELECT count(*) FROM delivery_runs r WHERE r.server_id = d.server_id
        AND r.scope_name = d.scope_name AND r.run_id > d.stored_run_id), 0) AS deliveries_behind
FROM drifted d
