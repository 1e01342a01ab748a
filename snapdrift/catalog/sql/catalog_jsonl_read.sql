WITH lines AS (
    SELECT file_path, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM stored_files WHERE ends_with(path_key, '/catalog.jsonl')
),
parsed AS (
    SELECT file_path, line_no, if(json_valid(line), line, 'null')::JSON AS doc,
        coalesce(json_type(doc, ['$.type', '$.schema', '$.name', '$.file'])
            = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR'], false) AS is_complete,
        if(is_complete, doc ->> '$.type', NULL) AS object_type,
        if(is_complete, doc ->> '$.schema', NULL) AS schema_name,
        if(is_complete, doc ->> '$.name', NULL) AS object_name
    FROM lines WHERE trim(line, ' ' || chr(9)) <> ''
)
SELECT file_path, line_no,
    CASE WHEN json_type(doc) <> 'OBJECT' THEN 'malformed' WHEN NOT is_complete THEN 'incomplete'
        WHEN line_no > min(line_no) OVER (
            PARTITION BY file_path, object_type, schema_name, object_name) THEN 'repeated'
        ELSE 'ok' END AS status,
    object_type, schema_name, object_name,
    if(is_complete, coalesce(json_array_length(doc, '$.columns'), 0), NULL)::INT AS n_columns
FROM parsed
