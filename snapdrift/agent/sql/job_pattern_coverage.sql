WITH fits AS (
    SELECT *, count(*) FILTER (is_active) OVER (PARTITION BY job_id) - is_active::INT AS n_others
    FROM pattern_fits
)
SELECT p.server_id, p.pattern, p.is_active, count(job_id) AS n_jobs,
    count(*) FILTER (n_others = 0) AS n_only, min(job_name) AS first_job,
    (SELECT count(*) FROM routed_jobs j WHERE j.server_id = p.server_id AND NOT is_exported)
        AS n_unexported
FROM all_patterns p LEFT JOIN fits USING (server_id, pattern)
GROUP BY p.server_id, p.pattern, p.is_active
