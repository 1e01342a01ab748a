WITH folders AS (
    SELECT server_id, server_folder AS folder FROM server_profiles
    UNION
    SELECT server_id, array_to_string(string_split(file_path, '/')[:2], '/')
    FROM snapshot_files f
    SEMI JOIN active_sources s ON s.server_id = f.server_id AND database_name = scope_name
    WHERE len(string_split(file_path, '/')) >= 3
)
SELECT server_id, server_folder || '/manifest.txt' AS file_path, count(*) AS n_folders,
    string_agg(folder || e'\r\n', '' ORDER BY folder) AS folder_lines
FROM server_profiles JOIN folders USING (server_id)
GROUP BY server_id, server_folder
