SELECT server_id, folder, listed_in, count(path_key) AS n_stored
FROM claims
LEFT JOIN stored_files ON split_part(path_key, '/', 1) = split_part(folder, '/', 1)
    AND starts_with(path_key, folder || '/')
GROUP BY ALL
