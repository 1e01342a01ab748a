SELECT file_path, strlen(content) AS n_bytes, starts_with(content, chr(65279)) AS has_bom,
    regexp_replace(content, '^\x{FEFF}', '') AS content
FROM repo_files
WHERE strlen(file_path) <= 1000 AND NOT regexp_matches(file_path, '\p{Cc}')
    AND len([part FOR part IN string_split(file_path, '/')
        IF part IN ('', '.', '..') OR strlen(part) > 200]) = 0
    AND file_path NOT IN (
        SELECT unnest([array_to_string(parts[:depth], '/') FOR depth IN range(1, len(parts))])
        FROM (SELECT string_split(file_path, '/') AS parts FROM repo_files))
