WITH wanted AS (SELECT * FROM latest_requests WHERE target = 'source')
SELECT s.server_id, database_name, coalesce(w.is_active, s.is_active) AS is_active, s.description,
    coalesce(requested_at, modified_at) AS modified_at,
    coalesce(requested_by, modified_by) AS modified_by,
    if(request_id IS NULL, 'untouched', 'updated') AS change
FROM sources s
LEFT JOIN wanted w ON w.server_id = s.server_id AND entry_key = lower(database_name)
    AND w.is_active <> s.is_active
UNION ALL
SELECT server_id, entry_name, is_active, nullif(description, ''), requested_at, requested_by,
    'inserted'
FROM wanted w ANTI JOIN sources s ON w.server_id = s.server_id AND entry_key = lower(database_name)
