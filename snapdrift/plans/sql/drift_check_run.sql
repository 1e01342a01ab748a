WITH gated AS (
    SELECT s.server_id, run_id, status AS run_status, status IN ('Succeeded', 'Warning') AS proceeds
    FROM servers s LEFT JOIN closed_runs r ON r.server_id = s.server_id AND run_rank = 1
)
SELECT server_id, run_id,
    if(proceeds, count(*) FILTER (status = 'unchanged'), NULL) AS n_unchanged,
    if(proceeds, count(*) FILTER (status = 'changed'), NULL) AS n_changed,
    if(proceeds, count(*) FILTER (status = 'missing'), NULL) AS n_missing,
    if(proceeds, count(*) FILTER (status = 'stored_only'), NULL) AS n_stored_only,
    CASE WHEN run_status = 'Skipped' THEN 0 WHEN proceeds IS NOT TRUE THEN 1
        WHEN n_changed + n_missing + n_stored_only > 0 THEN 2 ELSE 0 END AS exit_code
FROM gated LEFT JOIN file_statuses USING (server_id)
GROUP BY server_id, run_id, run_status, proceeds
