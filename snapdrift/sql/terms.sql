WITH
-- Every combination of type fields, with the text that declares it.
type_texts AS (
    SELECT t AS fields,
        CASE WHEN t.type_schema IS NOT NULL THEN '[' || replace(t.type_schema, ']', ']]') || '].'
            ELSE '' END
        || '[' || replace(t.type_name, ']', ']]') || ']'
        || CASE
            WHEN t.type_schema IS NOT NULL THEN ''
            WHEN t.type_name IN ('char', 'varchar', 'binary', 'varbinary', 'nchar', 'nvarchar')
                AND t.max_length = -1 THEN '(max)'
            WHEN t.type_name IN ('char', 'varchar', 'binary', 'varbinary')
                THEN '(' || t.max_length || ')'
            WHEN t.type_name IN ('nchar', 'nvarchar') THEN '(' || (t.max_length // 2) || ')'
            WHEN t.type_name IN ('decimal', 'numeric')
                THEN '(' || t.num_precision || ',' || t.num_scale || ')'
            WHEN t.type_name IN ('datetime2', 'time', 'datetimeoffset')
                THEN '(' || t.num_scale || ')'
            WHEN t.type_name = 'float' AND t.num_precision <> 53 THEN '(' || t.num_precision || ')'
            ELSE '' END AS type_text
    FROM (
        SELECT base_type AS t FROM sys_objects WHERE base_type IS NOT NULL
        UNION
        SELECT struct_pack(type_name, type_schema, max_length, num_precision, num_scale)
        FROM sys_columns
        UNION
        SELECT struct_pack(type_name, type_schema, max_length, num_precision, num_scale)
        FROM (SELECT unnest(parameters, recursive := true) FROM sys_objects)
    )
),
all_properties AS (SELECT db_id, object_id, unnest(properties, recursive := true) FROM sys_objects),
all_objects AS (
    SELECT o.*,
        '[' || replace(object_name, ']', ']]') || ']' AS quoted_name,
        '[' || replace(schema_name, ']', ']]') || '].' || quoted_name AS full_name,
        schema_name || '.' || object_name AS dotted_name,
        t.type_text AS base_type_text,
        NOT is_shipped AND NOT EXISTS (
            SELECT 1 FROM all_properties p
            WHERE p.db_id = o.db_id AND p.object_id = o.object_id AND p.column_id = 0
                AND p.property_name = 'microsoft_database_tools_support'
        ) AS is_user
    FROM sys_objects o LEFT JOIN type_texts t ON t.fields = o.base_type
),
user_objects AS (SELECT * FROM all_objects WHERE is_user),
user_tables AS (SELECT * FROM user_objects WHERE kind = 'U'),
all_columns AS (
    SELECT c.*, '[' || replace(column_name, ']', ']]') || ']' AS quoted_name, t.type_text
    FROM sys_columns c
    JOIN type_texts t
        ON t.fields = struct_pack(type_name, type_schema, max_length, num_precision, num_scale)
),
index_entries AS (
    SELECT e.*, c.column_name, c.quoted_name
    FROM (SELECT db_id, object_id, index_id, unnest(index_columns, recursive := true)
        FROM sys_indexes) e
    JOIN all_columns c USING (db_id, object_id, column_id)
),
real_indexes AS (
    SELECT i.*, '[' || replace(index_name, ']', ']]') || ']' AS quoted_name,
        key_list, included_list, full_list
    FROM sys_indexes i
    LEFT JOIN (
        SELECT db_id, object_id, index_id,
            string_agg(quoted_name || if(is_descending, ' DESC', ' ASC'), ', '
                ORDER BY key_ordinal, index_column_id) FILTER (key_ordinal > 0) AS key_list,
            string_agg(quoted_name, ', ' ORDER BY index_column_id)
                FILTER (is_included AND key_ordinal = 0) AS included_list,
            string_agg(quoted_name, ', ' ORDER BY index_column_id) AS full_list
        FROM index_entries GROUP BY ALL
    ) USING (db_id, object_id, index_id)
    WHERE index_name IS NOT NULL AND index_type > 0 AND NOT is_hypothetical
),
primary_key_columns AS (
    SELECT e.* FROM index_entries e
    JOIN (SELECT db_id, object_id, min(index_id) AS index_id
        FROM real_indexes WHERE is_primary_key GROUP BY ALL) USING (db_id, object_id, index_id)
    WHERE key_ordinal > 0
),
foreign_key_pairs AS (
    SELECT f.*, p.column_name AS parent_column, r.column_name AS referenced_column,
        p.quoted_name AS parent_quoted, r.quoted_name AS referenced_quoted,
        p.type_text = r.type_text AS same_type
    FROM (SELECT db_id, object_id, parent_id, referenced_id, unnest(fk_columns, recursive := true)
        FROM sys_objects) f
    LEFT JOIN all_columns p
        ON p.db_id = f.db_id AND p.object_id = f.parent_id AND p.column_id = f.column_id
    LEFT JOIN all_columns r ON r.db_id = f.db_id AND r.object_id = f.referenced_id
        AND r.column_id = f.referenced_column_id
),
column_lines AS (
    SELECT db_id, object_id, column_id,
        quoted_name || CASE WHEN computed_info IS NOT NULL THEN
            ' AS ' || computed_info.definition
            || if(computed_info.is_persisted, ' PERSISTED' || if(is_nullable, '', ' NOT NULL'), '')
        ELSE concat(' ', type_text,
            if(is_sparse, ' SPARSE', ''),
            if(period_kind = 1, ' GENERATED ALWAYS AS ROW START', ''),
            if(period_kind = 2, ' GENERATED ALWAYS AS ROW END', ''),
            if(is_hidden, ' HIDDEN', ''),
            ' IDENTITY(' || identity_info.start_value || ',' || identity_info.step_value || ')',
            if(is_rowguid, ' ROWGUIDCOL', ''),
            if(is_nullable, ' NULL', ' NOT NULL'),
            if(default_info.is_system_named, '',
                ' CONSTRAINT [' || replace(default_info.default_name, ']', ']]') || ']'),
            ' DEFAULT ' || default_info.definition)
        END AS line
    FROM all_columns
),
constraint_lines AS (
    SELECT db_id, object_id, disabled_name,
        row_number() OVER (PARTITION BY db_id, object_id ORDER BY part, name, id)::INT AS position,
        if(is_system_named, '', 'CONSTRAINT ' || quoted_name || ' ') || body AS line
    FROM (
        SELECT db_id, object_id, if(is_primary_key, 1, 2) AS part, index_name AS name,
            index_id AS id, is_system_named, quoted_name, NULL AS disabled_name,
            if(is_primary_key, 'PRIMARY KEY', 'UNIQUE')
            || if(index_type = 1, ' CLUSTERED (', ' NONCLUSTERED (') || key_list || ')'
            || if(ignore_dup_key, ' WITH (IGNORE_DUP_KEY = ON)', '') AS body
        FROM real_indexes WHERE (is_primary_key OR is_unique_constraint) AND key_list IS NOT NULL
        UNION ALL
        SELECT db_id, parent_id, 3, object_name, object_id, is_system_named, quoted_name,
            if(is_disabled AND NOT is_system_named, quoted_name, NULL), 'CHECK ' || definition
        FROM all_objects WHERE kind = 'C' AND definition IS NOT NULL
    )
),
scripted_objects AS (
    SELECT o.*, k.object_type, p.full_name AS parent_full_name,
        p.schema_name AS parent_schema, p.object_name AS parent_name,
        k.directory || '/' || regexp_replace(
            CASE o.kind WHEN 'SC' THEN o.object_name WHEN 'DT' THEN 'DB_' || o.object_name
                WHEN 'TR' THEN p.dotted_name || '.' || o.object_name ELSE o.dotted_name END,
            '[\\/:*?"<>|]', '_', 'g') || '.sql' AS sub_path
    FROM user_objects o
    JOIN (VALUES ('U', 'Tables', 'Table'), ('V', 'Views', 'View'),
        ('P', 'StoredProcedures', 'StoredProcedure'), ('FN', 'Functions', 'Function'),
        ('IF', 'Functions', 'Function'), ('TF', 'Functions', 'Function'),
        ('TR', 'Triggers', 'Trigger'), ('DT', 'Triggers', 'DatabaseTrigger'),
        ('SC', 'Schemas', 'Schema'), ('AT', 'Types', 'AliasType'), ('TT', 'Types', 'TableType'),
        ('SO', 'Sequences', 'Sequence'), ('SN', 'Synonyms', 'Synonym')
    ) k(kind, directory, object_type) ON k.kind = o.kind
    LEFT JOIN user_objects p ON p.db_id = o.db_id AND p.object_id = o.parent_id
    WHERE o.kind <> 'TR' OR p.object_id IS NOT NULL
),
-- Foreign keys between user tables, and which tables each table reaches along them.
table_links AS (
    SELECT f.db_id, f.object_id AS fk_id, f.parent_id, f.referenced_id
    FROM sys_objects f
    JOIN user_tables p ON p.db_id = f.db_id AND p.object_id = f.parent_id
    JOIN user_tables r ON r.db_id = f.db_id AND r.object_id = f.referenced_id
    WHERE f.kind = 'F'
),
table_reach AS (
    WITH RECURSIVE reach(db_id, src, dst) AS (
        SELECT db_id, object_id, object_id FROM user_tables
        UNION
        SELECT r.db_id, r.src, l.referenced_id
        FROM reach r JOIN table_links l ON l.db_id = r.db_id AND l.parent_id = r.dst
    )
    SELECT * FROM reach
),
all_settings AS (SELECT server_id, unnest(settings, recursive := true) FROM servers),
server_profiles AS (
    SELECT server_id,
        max(setting_value) FILTER (setting_key = 'ExportMode') AS mode,
        max(setting_value) FILTER (setting_key = 'ConfigDataMaxRows') AS row_limit,
        coalesce(nullif(max(setting_value) FILTER (setting_key = 'Environment'), ''),
            'PROD') AS env,
        coalesce(nullif(max(setting_value) FILTER (setting_key = 'ServerLabel'), ''),
            server_name) AS label,
        '_Server/' || regexp_replace(env, '[\\/:*?"<>|]', '_', 'g')
            || '/' || regexp_replace(label, '[\\/:*?"<>|]', '_', 'g') AS server_folder
    FROM servers LEFT JOIN all_settings USING (server_id)
    GROUP BY server_id, server_name
),
active_sources AS (
    SELECT s.*, p.label,
        coalesce(nullif(folder_name, ''), database_name) AS folder,
        coalesce(nullif(environment, ''), p.env, 'PROD') AS own_env,
        regexp_replace(folder, '[\\/:*?"<>|]', '_', 'g')
            || '/' || regexp_replace(own_env, '[\\/:*?"<>|]', '_', 'g') || '/' AS base_path,
        if(regexp_full_match(row_limit, '[0-9]{1,18}'), try_cast(row_limit AS BIGINT), 10000)
            AS max_rows,
        CASE WHEN db_state IS NULL THEN 'absent' WHEN db_state <> 'ONLINE' THEN 'offline'
            WHEN read_error IS NOT NULL THEN 'failed' ELSE 'ok' END AS health
    FROM sources s LEFT JOIN server_profiles p USING (server_id)
    WHERE is_active
),
twins AS (
    SELECT p.db_id AS prod_db_id, t.db_id AS test_db_id,
        p.server_id AS prod_server_id, t.server_id AS test_server_id
    FROM active_sources p JOIN active_sources t ON lower(p.folder) = lower(t.folder)
    WHERE p.own_env = 'PROD' AND t.own_env = 'TEST'
),
all_specs AS (SELECT db_id, unnest(table_specs, recursive := true) FROM sources),
config_tables AS (
    SELECT t.db_id, t.object_id, t.full_name, t.dotted_name,
        'ConfigData/' || regexp_replace(t.dotted_name, '[\\/:*?"<>|]', '_', 'g') || '.sql'
            AS sub_path,
        [[trim(item, ' ') FOR item IN string_split(lower(translate(text, '[]', '')), ',')
            IF trim(item, ' ') <> '']
            FOR text IN [concat(order_by), concat(exclude_columns), concat(mask_columns)]] AS lists,
        lists[1] AS ordered, lists[2] AS excluded, lists[3] AS masked,
        ['entry_no', 'entry_key', 'text_value', 'amount', 'ratio', 'is_enabled', 'valid_from',
            'changed_at', 'row_guid', 'payload', 'secret'] AS value_columns,
        [name FOR name IN value_columns IF name NOT IN excluded] AS exported
    FROM user_tables t
    JOIN all_specs s ON s.db_id = t.db_id AND s.is_active
        AND lower(s.schema_name) = lower(t.schema_name) AND lower(s.table_name) = lower(object_name)
),
latest_rows AS (
    SELECT * FROM config_rows
    QUALIFY captured_on = max(captured_on) OVER (PARTITION BY db_id, object_id)
),
capture_steps AS (
    SELECT *, lag(captured_on) OVER (PARTITION BY db_id, object_id ORDER BY captured_on) AS earlier
    FROM (SELECT DISTINCT db_id, object_id, captured_on FROM config_rows)
    QUALIFY earlier IS NOT NULL
),
literal_rows AS (
    SELECT db_id, object_id, captured_on,
        [coalesce(literal, 'NULL') FOR literal IN [
            entry_no::VARCHAR, texts[1], texts[2], amount::VARCHAR,
            if(isfinite(ratio),
                regexp_replace(printf('%.16e', ratio), 'e([-+])(\d\d)$', 'e\10\2'), NULL),
            is_enabled::INT::VARCHAR, '''' || valid_from || '''',
            '''' || replace(strftime(changed_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '''',
            '''' || replace(row_guid, '''', '''''') || '''', '0x' || hex(payload), texts[3]
        ]] AS literals
    FROM (
        SELECT *, ['N''' || replace(replace(replace(replace(text, '''', ''''''),
            chr(13) || chr(10), ''' + NCHAR(13) + NCHAR(10) + N'''),
            chr(13), ''' + NCHAR(13) + N'''), chr(10), ''' + NCHAR(10) + N''') || ''''
            FOR text IN [entry_key, text_value, secret]] AS texts
        FROM config_rows
    )
),
latest_requests AS (
    SELECT *, lower(entry_name) AS entry_key FROM config_requests
    WHERE entry_name IS NOT NULL
        AND (target <> 'table_spec' OR (schema_name IS NOT NULL AND table_name IS NOT NULL))
    QUALIFY row_number() OVER (
        PARTITION BY server_id, target, lower(entry_name),
            if(target = 'table_spec', [lower(schema_name), lower(table_name)], NULL)
        ORDER BY requested_at DESC, request_id DESC) = 1
),
all_patterns AS (SELECT server_id, unnest(job_patterns, recursive := true) FROM servers),
-- Patterns are rewritten as globs, whose sets work alike.
pattern_fits AS (
    SELECT p.*, j.job_id, j.job_name
    FROM all_patterns p JOIN agent_jobs j USING (server_id)
    WHERE NOT list_has_any(regexp_extract_all(pattern, '\[[^\]]*\]|.'), ['[', '[]', '[^]'])
        AND lower(job_name) GLOB array_to_string([
            CASE WHEN token = '%' THEN '*' WHEN token = '_' THEN '?'
                WHEN token IN ('*', '?', '\') THEN '\' || token
                ELSE regexp_replace(token, '^\[\^', '[!') END
            FOR token IN regexp_extract_all(lower(pattern), '\[[^\]]*\]|.')], '')
),
routed_jobs AS (
    SELECT j.*, s.db_id,
        j.job_id IN (SELECT job_id FROM pattern_fits WHERE is_active) AS is_exported,
        coalesce(s.base_path, p.server_folder || '/') || 'Jobs/'
            || regexp_replace(job_name, '[\\/:*?"<>|]', '_', 'g') || '.sql' AS file_path
    FROM (
        SELECT *, list_distinct([lower(step.database_name) FOR step IN coalesce(steps, [])
            IF step.subsystem = 'TSQL']) AS databases
        FROM agent_jobs
    ) j
    JOIN server_profiles p USING (server_id)
    LEFT JOIN active_sources s ON s.server_id = j.server_id AND len(databases) = 1
        AND lower(s.database_name) = databases[1]
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY s.db_id) = 1
),
delivered_files AS (
    SELECT DISTINCT server_id, scope_name, run_id, file_path, object_type, content,
        lower(file_path) AS path_key,
        regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
    FROM deliveries
),
delivery_runs AS (
    SELECT *, row_number() OVER w AS delivery_no,
        lag(run_id) OVER w AS previous_run_id, lead(run_id) OVER w AS next_run_id
    FROM (SELECT DISTINCT server_id, scope_name, run_id FROM deliveries)
    WINDOW w AS (PARTITION BY server_id, scope_name ORDER BY run_id)
),
snapshot_files AS (
    SELECT * FROM delivered_files
    QUALIFY run_id = max(run_id) OVER (PARTITION BY server_id, scope_name)
),
stored_files AS (
    SELECT *, lower(file_path) AS path_key,
        regexp_matches(lower(file_path), '\.(sql|jsonl|json|txt)$') AS is_export,
        regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
    FROM repo_files
),
claims AS (
    SELECT server_id, lower(array_to_string(segments, '/')) AS folder,
        if(count(DISTINCT age) = 2, 'both', min(age)) AS listed_in
    FROM (
        SELECT *, trim(raw, ' ' || chr(9)) AS line,
            [part FOR part IN string_split(line, '/') IF part <> ''] AS segments
        FROM (
            SELECT server_id, 'new' AS age, unnest(string_split(text, chr(10))) AS raw
            FROM snapshot_files WHERE object_type = 'Manifest'
            UNION ALL
            SELECT server_id, 'old', unnest(string_split(r.text, chr(10)))
            FROM snapshot_files JOIN stored_files r USING (path_key) WHERE object_type = 'Manifest'
        )
    )
    WHERE len(segments) >= 2 AND '..' NOT IN segments
        AND NOT regexp_matches(line, '^([#/\\]|[A-Za-z]:)')
    GROUP BY ALL
),
claimed_paths AS (
    SELECT DISTINCT server_id, path_key
    FROM claims JOIN stored_files ON split_part(path_key, '/', 1) = split_part(folder, '/', 1)
        AND starts_with(path_key, folder || '/')
    WHERE is_export
),
file_statuses AS (
    SELECT server_id, path_key,
        CASE WHEN count(r.text) = 0 THEN 'missing' WHEN bool_and(s.text = r.text) THEN 'unchanged'
            ELSE 'changed' END AS status
    FROM snapshot_files s LEFT JOIN stored_files r USING (path_key)
    GROUP BY server_id, path_key
    UNION ALL
    SELECT server_id, path_key, 'stored_only'
    FROM claimed_paths ANTI JOIN snapshot_files USING (server_id, path_key)
),
changed_files AS (
    SELECT s.server_id, s.scope_name, s.file_path, s.text, r.text AS stored_text
    FROM snapshot_files s
    JOIN (SELECT path_key, arg_min(text, file_path) AS text FROM stored_files GROUP BY ALL) r
        USING (path_key)
    WHERE s.text <> r.text
),
log_rows AS (SELECT DISTINCT * FROM run_log),
closed_runs AS (
    SELECT r.run_id, r.server_id, export_mode, started_at, finished_at,
        count(*) FILTER (origin = 'T-SQL' AND log_level = 'WARN' AND export_mode <> 'Off')
            AS n_warnings,
        count(*) FILTER (origin = 'T-SQL' AND log_level = 'ERROR' AND export_mode <> 'Off')
            AS n_errors,
        count(*) FILTER (origin = 'Writer' AND log_level = 'ERROR') AS n_writer_errors,
        CASE WHEN export_mode = 'Off' THEN 'Skipped' WHEN finished_at IS NULL THEN 'Running'
            WHEN n_errors > 0 THEN 'Failed' WHEN n_warnings > 0 THEN 'Warning'
            ELSE 'Succeeded' END AS status,
        row_number() OVER (PARTITION BY r.server_id ORDER BY r.run_id DESC)::INT AS run_rank
    FROM export_runs r LEFT JOIN log_rows l USING (run_id)
    GROUP BY r.run_id, r.server_id, export_mode, started_at, finished_at
),
attempts AS (
    SELECT server_id, database_name, run_id, min(logged_at) AS logged_at,
        CASE WHEN bool_or(log_level = 'ERROR') THEN 'failed'
            WHEN bool_or(log_level = 'INFO') THEN 'ok' ELSE 'unavailable' END AS outcome
    FROM run_log WHERE origin = 'T-SQL' AND run_id IS NOT NULL AND database_name IS NOT NULL
    GROUP BY server_id, database_name, run_id
),
drift_reports AS (
    SELECT run_id,
        lower(regexp_extract(message, '(?s)^Drift: (CHANGED|MISSING|STORED_ONLY) (.+)', 2))
            AS path_key
    FROM log_rows WHERE origin = 'Writer' AND path_key <> ''
),
sync_actions AS (
    WITH publishers AS (
        SELECT server_id FROM server_profiles JOIN closed_runs USING (server_id)
        WHERE coalesce(mode, '') IN ('', 'Export') AND run_rank = 1
            AND status IN ('Succeeded', 'Warning')
    ),
    wanted AS (
        SELECT * FROM snapshot_files SEMI JOIN publishers USING (server_id)
        QUALIFY row_number() OVER (PARTITION BY path_key ORDER BY run_id DESC, content DESC) = 1
    )
    SELECT path_key, w.server_id, w.text,
        if(bool_and(w.text = r.text), 'unchanged', 'written') AS action
    FROM wanted w LEFT JOIN stored_files r USING (path_key)
    GROUP BY path_key, w.server_id, w.text
    UNION ALL
    SELECT path_key, min(server_id), NULL, if(count(server_id) > 0, 'deleted', 'untouched')
    FROM stored_files
    ANTI JOIN wanted USING (path_key)
    LEFT JOIN (SELECT * FROM claimed_paths SEMI JOIN publishers USING (server_id)) USING (path_key)
    GROUP BY path_key
),
scope_sources AS (
    SELECT * REPLACE (if(database_name = '(Server)'
        OR count(*) OVER (PARTITION BY server_id, database_name) > 1, 'failed', health) AS health)
    FROM active_sources
),
fresh_paths AS (
    SELECT server_id, database_name AS scope_name, base_path || sub_path AS file_path
    FROM scope_sources
    JOIN (
        SELECT db_id, sub_path FROM scripted_objects
        UNION ALL SELECT db_id, sub_path FROM config_tables
        UNION ALL SELECT DISTINCT db_id, 'catalog.jsonl' FROM user_objects
            WHERE kind IN ('U', 'V', 'P', 'FN', 'IF', 'TF')
        UNION ALL SELECT db_id, 'database.json' FROM sources
    ) USING (db_id)
    WHERE health = 'ok'
    UNION ALL
    SELECT server_id, '(Server)', file_path FROM routed_jobs WHERE is_exported
),
scope_outcomes AS (
    SELECT server_id, scope_name,
        CASE WHEN mode = 'Off' THEN 'skipped'
            WHEN mode NOT IN ('Export', 'DriftCheck') THEN 'invalid'
            WHEN scope_name <> '(Server)' AND health IS NULL THEN 'retired'
            WHEN health <> 'ok' THEN health WHEN collides THEN 'failed'
            ELSE 'refreshed' END AS outcome,
        coalesce(n_held, 0) AS files_before,
        CASE outcome WHEN 'refreshed' THEN coalesce(n_fresh, 0) WHEN 'retired' THEN 0
            ELSE files_before END AS files_after
    FROM (
        SELECT server_id, '(Server)' AS scope_name FROM servers
        UNION SELECT server_id, database_name FROM active_sources
        UNION SELECT server_id, scope_name FROM deliveries
    )
    JOIN server_profiles USING (server_id)
    LEFT JOIN (SELECT DISTINCT server_id, database_name AS scope_name, health FROM scope_sources)
        USING (server_id, scope_name)
    LEFT JOIN (SELECT server_id, scope_name, count(*) AS n_held FROM snapshot_files
        WHERE object_type <> 'Manifest' GROUP BY ALL) USING (server_id, scope_name)
    LEFT JOIN (SELECT server_id, scope_name, count(*) AS n_fresh,
            count(*) > count(DISTINCT lower(file_path)) AS collides
        FROM fresh_paths GROUP BY ALL) USING (server_id, scope_name)
),
lake_sizes(table_name, n_rows) AS (
    SELECT 'region', count(*) FROM region
    UNION ALL SELECT 'nation', count(*) FROM nation
    UNION ALL SELECT 'customer', count(*) FROM customer
    UNION ALL SELECT 'supplier', count(*) FROM supplier
    UNION ALL SELECT 'part', count(*) FROM part
    UNION ALL SELECT 'orders', count(*) FROM orders
    UNION ALL SELECT 'lineitem', count(*) FROM lineitem
    UNION ALL SELECT 'events', count(*) FROM events
    UNION ALL SELECT 'documents', count(*) FROM documents
    UNION ALL SELECT 'embeddings', count(*) FROM embeddings
    UNION ALL SELECT 'pages', count(*) FROM pages
    UNION ALL SELECT 'benchmark', count(*) FROM benchmark
    UNION ALL SELECT 'labels', count(*) FROM labels
    UNION ALL SELECT 'conversations', count(*) FROM conversations
)
