WITH files AS (
    SELECT text, split_part(path_key, '/', 1) AS folder, split_part(path_key, '/', 2) AS env,
        array_to_string(string_split(path_key, '/')[3:], '/') AS sub_path
    FROM stored_files
    WHERE env IN ('prod', 'test') AND folder <> '_server' AND sub_path NOT IN ('', 'database.json')
    QUALIFY count(DISTINCT env) OVER (PARTITION BY folder) = 2
)
SELECT folder, sub_path,
    CASE WHEN count(DISTINCT env) = 1 THEN 'only_' || min(env)
        WHEN count(DISTINCT text) = 1 THEN 'same' ELSE 'different' END AS status
FROM files GROUP BY folder, sub_path
