WITH databases AS (
    SELECT server_id, lower(database_name) AS entry_key, db_id FROM sources
    UNION ALL
    SELECT server_id, entry_key, NULL FROM latest_requests r
    ANTI JOIN sources s ON s.server_id = r.server_id AND lower(database_name) = entry_key
    WHERE target = 'source'
),
entries AS (
    SELECT server_id, 'setting' AS target, [lower(setting_key)] AS key, [NULL::BIGINT] AS owner,
        true AS was_active
    FROM all_settings
    UNION ALL SELECT server_id, 'job_pattern', [lower(pattern)], [NULL], is_active FROM all_patterns
    UNION ALL SELECT server_id, 'source', [lower(database_name)], [NULL], is_active FROM sources
    UNION ALL
    SELECT server_id, 'table_spec', [lower(database_name), lower(schema_name), lower(table_name)],
        [db_id], t.is_active
    FROM all_specs t JOIN sources USING (db_id)
),
wanted AS (
    SELECT r.server_id, target, is_active AS wants_active, [db_id] AS owner,
        [r.entry_key] || if(target = 'table_spec', [lower(schema_name), lower(table_name)], [])
            AS key,
        target = 'table_spec' AND d.server_id IS NULL AS is_rejected
    FROM latest_requests r
    LEFT JOIN databases d
        ON d.server_id = r.server_id AND d.entry_key = r.entry_key AND target = 'table_spec'
)
SELECT server_id, target,
    count(DISTINCT key) FILTER (is_new AND NOT is_rejected) AS n_inserted,
    count(*) FILTER (was_active IS NOT NULL AND wants_active IS NOT NULL AND target <> 'job_pattern'
        AND (target <> 'source' OR was_active <> wants_active)) AS n_updated,
    count(*) FILTER (is_rejected) AS n_rejected,
    count(*) FILTER (if(target = 'source', coalesce(wants_active, was_active),
        coalesce(was_active, NOT is_rejected))) AS n_active
FROM (SELECT server_id, unnest(['setting', 'source', 'table_spec', 'job_pattern']) AS target
    FROM servers)
LEFT JOIN (
    SELECT *, count(was_active) OVER (PARTITION BY server_id, target, key) = 0 AS is_new
    FROM entries FULL JOIN wanted USING (server_id, target, key, owner)
) USING (server_id, target)
GROUP BY server_id, target
