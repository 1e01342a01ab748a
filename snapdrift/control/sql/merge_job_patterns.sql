SELECT server_id, pattern, is_active, description, 'untouched' AS change FROM all_patterns
UNION ALL
SELECT server_id, entry_name, true, description, 'inserted'
FROM latest_requests w
SEMI JOIN servers USING (server_id)
ANTI JOIN all_patterns p ON p.server_id = w.server_id AND entry_key = lower(pattern)
WHERE target = 'job_pattern'
