SELECT server_id,
    row_number() OVER (PARTITION BY server_id ORDER BY status = 'stored_only', path_key)::INT
        AS position,
    path_key, status, greatest(count(*) OVER (PARTITION BY server_id) - 200, 0) AS n_more
FROM file_statuses WHERE status <> 'unchanged'
QUALIFY position <= 200
