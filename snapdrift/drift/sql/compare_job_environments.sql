WITH jobs AS (
    SELECT server_id, job_id, lower(job_name) AS job_key,
        (is_enabled, description, category_name, owner_name, notify_level_eventlog,
            notify_level_email, operator_name, delete_level, start_step_id) AS settings,
        list_sort([struct_update(step, database_name := '') FOR step IN coalesce(steps, [])])
            AS steps,
        list_sort([struct_update(entry, schedule_id := 0) FOR entry IN coalesce(schedules, [])])
            AS schedules
    FROM agent_jobs
),
paired AS (
    SELECT prod_server_id, test_server_id, job_key,
        arg_min(j, job_id) FILTER (server_id = prod_server_id) AS p,
        arg_min(j, job_id) FILTER (server_id = test_server_id) AS t
    FROM (
        SELECT *, unnest([prod_server_id, test_server_id]) AS server_id FROM twins
        WHERE prod_server_id <> test_server_id
    )
    JOIN jobs j USING (server_id)
    GROUP BY prod_server_id, test_server_id, job_key
)
SELECT prod_server_id, test_server_id, job_key,
    CASE WHEN t IS NULL THEN 'only_prod' WHEN p IS NULL THEN 'only_test'
        WHEN differing = '' THEN 'same' ELSE 'different' END AS status,
    if(status = 'different', differing, NULL) AS differences
FROM (
    SELECT *, concat_ws(',',
        if(p.settings IS DISTINCT FROM t.settings, 'settings', NULL),
        if(p.steps IS DISTINCT FROM t.steps, 'steps', NULL),
        if(p.schedules IS DISTINCT FROM t.schedules, 'schedules', NULL)) AS differing
    FROM paired
)
