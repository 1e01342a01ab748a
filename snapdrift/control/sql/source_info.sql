SELECT db_id, base_path || 'database.json' AS file_path,
    '{' || concat_ws(',',
        '"database":' || to_json(database_name),
        '"environment":' || to_json(own_env),
        '"server":' || to_json(label),
        '"compatibilityLevel":' || compatibility_level,
        '"collation":' || to_json(collation_name)
    ) || '}' || chr(13) || chr(10) AS content
FROM active_sources SEMI JOIN servers USING (server_id)
WHERE health = 'ok'
