WITH unmatched AS (
    SELECT *, regexp_replace(path_key, '[^/]*$', '') AS directory,
        list_distinct([nullif(trim(line, e' \t'), '') FOR line IN string_split(text, chr(10))])
            AS lines
    FROM (
        SELECT server_id, scope_name, file_path, path_key, text
        FROM snapshot_files ANTI JOIN stored_files USING (path_key)
        UNION ALL
        SELECT NULL, NULL, file_path, path_key, text
        FROM stored_files ANTI JOIN snapshot_files USING (path_key)
    )
)
SELECT m.server_id, m.scope_name, m.file_path, l.file_path AS stored_path,
    len(list_intersect(m.lines, l.lines)) / len(list_distinct(m.lines || l.lines)) AS similarity
FROM unmatched m JOIN unmatched l USING (directory)
WHERE m.server_id IS NOT NULL AND l.server_id IS NULL AND len(m.lines) > 0 AND similarity >= 0.5
QUALIFY row_number() OVER (
    PARTITION BY m.server_id, m.scope_name, m.file_path ORDER BY similarity DESC, l.file_path) = 1
