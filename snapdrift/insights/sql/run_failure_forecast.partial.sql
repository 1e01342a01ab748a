SELECT run_id, server_id, n_errors > 0 AS failed FROM closed_runs
WHERE export_mode <> 'Off' AND started_at >= TIMESTAMP '2025-03-24'
