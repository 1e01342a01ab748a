WITH checks AS (
    SELECT server_id, run_id, row_number() OVER w AS check_no, lead(run_id) OVER w AS next_run_id
    FROM export_runs
    WHERE export_mode = 'DriftCheck'
        AND run_id IN (SELECT run_id FROM run_log WHERE origin = 'Writer')
    WINDOW w AS (PARTITION BY server_id ORDER BY run_id)
)
SELECT server_id, path_key, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
    count(*) AS n_checks, last(next_run_id ORDER BY run_id) AS resolved_run_id
FROM (
    SELECT *, check_no - row_number() OVER (PARTITION BY server_id, path_key ORDER BY run_id)
        AS stretch
    FROM checks JOIN (SELECT DISTINCT * FROM drift_reports) USING (run_id)
)
GROUP BY server_id, path_key, stretch
