SELECT array_to_string(segments[:depth], '/') AS folder, count(*) AS n_files,
    sum(strlen(content))::BIGINT AS n_bytes, max(modified_at) AS last_modified_at
FROM (
    SELECT *, string_split(path_key, '/') AS segments, if(segments[1] = '_server', 3, 2) AS depth
    FROM stored_files
    ANTI JOIN claimed_paths USING (path_key)
    ANTI JOIN snapshot_files USING (path_key)
)
WHERE is_export AND len(segments) > depth
GROUP BY ALL
