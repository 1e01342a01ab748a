SELECT job_id, server_id, is_exported, db_id, file_path,
    CASE WHEN db_id IS NOT NULL THEN 'one_database' WHEN len(databases) = 0 THEN 'no_database'
        WHEN len(databases) > 1 THEN 'several_databases' ELSE 'database_not_exported' END AS reason
FROM routed_jobs
