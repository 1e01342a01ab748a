WITH simplified AS (
    SELECT server_id, scope_name, file_path,
        [[trim(line, e' \t') FOR line IN string_split(side, chr(10)) IF trim(line, e' \t') <> '']
            FOR side IN [text, stored_text]] AS trimmed,
        [[line FOR line IN side IF NOT starts_with(line, '--')] FOR side IN trimmed] AS code,
        [[lower(line) FOR line IN side] FOR side IN code] AS lowered
    FROM changed_files
)
SELECT server_id, scope_name, file_path,
    CASE WHEN trimmed[1] = trimmed[2] THEN 'whitespace' WHEN code[1] = code[2] THEN 'comments'
        WHEN lowered[1] = lowered[2] THEN 'letter_case'
        WHEN list_sort(lowered[1]) = list_sort(lowered[2]) THEN 'line_order'
        ELSE 'substantive' END AS difference
FROM simplified
