WITH snapshots AS (
    SELECT db_id, s.server_id, max(run_id) AS snapshot_run_id
    FROM active_sources s
    LEFT JOIN delivery_runs d ON d.server_id = s.server_id AND scope_name = database_name
    GROUP BY ALL
),
counted AS (
    SELECT db_id, snapshot_run_id,
        count(*) FILTER (export_mode <> 'Off' AND (run_id > snapshot_run_id) IS NOT FALSE)
            AS runs_behind
    FROM snapshots LEFT JOIN export_runs USING (server_id)
    GROUP BY db_id, snapshot_run_id
)
SELECT db_id, snapshot_run_id, runs_behind,
    ((SELECT max(started_at)::DATE FROM export_runs) - started_at::DATE)::INT AS age_days,
    CASE WHEN snapshot_run_id IS NULL THEN 'never' WHEN runs_behind = 0 THEN 'current'
        ELSE 'stale' END AS freshness
FROM counted LEFT JOIN export_runs ON run_id = snapshot_run_id
