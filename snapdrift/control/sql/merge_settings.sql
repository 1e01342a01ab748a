WITH wanted AS (
    SELECT * FROM latest_requests SEMI JOIN servers USING (server_id) WHERE target = 'setting'
)
SELECT s.server_id, setting_key, s.setting_value,
    if(request_id IS NULL, s.description, w.description) AS description,
    if(request_id IS NULL, 'untouched', 'updated') AS change
FROM all_settings s
LEFT JOIN wanted w ON w.server_id = s.server_id AND entry_key = lower(setting_key)
UNION ALL
SELECT server_id, entry_name, setting_value, description, 'inserted'
FROM wanted w
ANTI JOIN all_settings s ON w.server_id = s.server_id AND entry_key = lower(setting_key)
