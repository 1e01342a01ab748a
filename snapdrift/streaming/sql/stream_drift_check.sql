WITH files AS (SELECT * FROM delivered_files WHERE scope_name <> '(Server)'),
folders AS (
    SELECT DISTINCT server_id, scope_name, run_id,
        regexp_extract(path_key, '^[^/]*/[^/]*/') AS folder
    FROM files WHERE folder <> ''
)
SELECT server_id, scope_name, run_id, path_key,
    if(count(r.text) = 0, 'missing', 'changed') AS status
FROM files f LEFT JOIN stored_files r USING (path_key)
GROUP BY server_id, scope_name, run_id, path_key HAVING bool_and(f.text = r.text) IS NOT TRUE
UNION ALL
SELECT DISTINCT server_id, scope_name, run_id, path_key, 'stored_only'
FROM folders
JOIN stored_files ON regexp_extract(path_key, '^[^/]*/[^/]*/') = folder
ANTI JOIN files USING (server_id, scope_name, run_id, path_key)
WHERE is_export AND NOT starts_with(path_key, folder || 'jobs/')
