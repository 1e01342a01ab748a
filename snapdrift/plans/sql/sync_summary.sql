WITH gated AS (
    SELECT p.server_id, run_id, coalesce(nullif(mode, ''), 'Export') AS export_mode,
        status AS run_status, coalesce(status IN ('Succeeded', 'Warning'), false) AS proceeds
    FROM server_profiles p LEFT JOIN closed_runs r ON r.server_id = p.server_id AND run_rank = 1
),
results AS (
    SELECT server_id, action FROM sync_actions
    UNION ALL
    SELECT server_id, if(status = 'unchanged', status, 'drifted')
    FROM file_statuses JOIN gated USING (server_id)
    WHERE proceeds AND export_mode = 'DriftCheck'
)
SELECT server_id, run_id, export_mode,
    count(*) FILTER (action = 'written') AS n_written,
    count(*) FILTER (action = 'unchanged') AS n_unchanged,
    count(*) FILTER (action = 'deleted') AS n_deleted,
    count(*) FILTER (action = 'drifted') AS n_drifted,
    CASE WHEN export_mode NOT IN ('Export', 'DriftCheck', 'Off') THEN 1
        WHEN export_mode = 'Off' OR run_status = 'Skipped' THEN 0
        WHEN NOT proceeds THEN 1 WHEN n_drifted > 0 THEN 2 ELSE 0 END AS exit_code
FROM gated LEFT JOIN results USING (server_id)
GROUP BY server_id, run_id, export_mode, run_status, proceeds
