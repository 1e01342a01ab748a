SELECT db_id, server_id, own_env AS environment, base_path, health,
    CASE health WHEN 'ok' THEN 'INFO' WHEN 'failed' THEN 'ERROR' ELSE 'WARN' END AS log_level
FROM active_sources
