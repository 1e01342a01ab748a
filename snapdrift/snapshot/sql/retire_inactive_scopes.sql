SELECT f.server_id, scope_name, run_id, count(*) AS n_files,
    CASE WHEN scope_name = '(Server)' THEN 'server' WHEN is_active THEN 'active'
        WHEN NOT is_active THEN 'inactive' ELSE 'unregistered' END AS verdict,
    if(verdict IN ('inactive', 'unregistered'), n_files, 0) AS n_dropped
FROM snapshot_files f
LEFT JOIN sources s ON s.server_id = f.server_id AND database_name = scope_name
GROUP BY f.server_id, scope_name, run_id, is_active
