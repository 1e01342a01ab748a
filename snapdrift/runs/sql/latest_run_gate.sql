SELECT s.server_id, coalesce(r.run_rank, 1) AS run_rank, r.run_id, r.status,
    CASE WHEN newest.status IN ('Succeeded', 'Warning') THEN 'proceed'
        WHEN newest.status = 'Skipped' THEN 'nothing' ELSE 'refuse' END AS decision
FROM servers s
LEFT JOIN closed_runs r ON r.server_id = s.server_id AND r.run_rank <= 10
LEFT JOIN closed_runs newest ON newest.server_id = s.server_id AND newest.run_rank = 1
