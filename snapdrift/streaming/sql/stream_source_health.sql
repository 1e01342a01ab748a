SELECT server_id, database_name, max(run_id) AS last_run_id,
    arg_max(outcome, run_id) AS last_outcome, last_ok_run_id,
    count(*) FILTER ((run_id > last_ok_run_id) IS NOT FALSE) AS n_bad_since
FROM (
    SELECT *, max(run_id) FILTER (outcome = 'ok') OVER (PARTITION BY server_id, database_name)
        AS last_ok_run_id
    FROM attempts
)
GROUP BY server_id, database_name, last_ok_run_id
