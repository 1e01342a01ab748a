SELECT server_id, coalesce(mode, 'Export') AS export_mode,
    count(*) FILTER (outcome = 'refreshed') AS n_refreshed,
    count(*) FILTER (outcome IN ('absent', 'offline')) AS n_kept,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    count(*) FILTER (outcome = 'retired') AS n_retired,
    CASE WHEN n_failed > 0 THEN 'none' WHEN export_mode = 'Export' THEN 'publish'
        WHEN export_mode = 'DriftCheck' THEN 'check' ELSE 'none' END AS second_step
FROM server_profiles JOIN scope_outcomes USING (server_id)
GROUP BY server_id, mode
