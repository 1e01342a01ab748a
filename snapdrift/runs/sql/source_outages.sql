SELECT bad.server_id, bad.database_name, min(bad.run_id) AS first_run_id,
    max(bad.run_id) AS last_run_id, count(*) AS n_runs,
    count(*) FILTER (bad.outcome = 'failed') AS n_failed,
    arg_min(bad.logged_at, bad.run_id) AS began_at, good.logged_at AS recovered_at
FROM (SELECT * FROM attempts WHERE outcome <> 'ok') bad
ASOF LEFT JOIN (SELECT * FROM attempts WHERE outcome = 'ok') good
    ON good.server_id = bad.server_id AND good.database_name = bad.database_name
    AND bad.run_id < good.run_id
GROUP BY bad.server_id, bad.database_name, good.run_id, good.logged_at
