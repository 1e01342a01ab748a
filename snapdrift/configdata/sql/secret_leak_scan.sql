WITH secrets AS (
    SELECT DISTINCT secret, '''' || replace(secret, '''', '''''') || '''' AS literal
    FROM config_rows WHERE length(secret) >= 8
),
leaks AS (SELECT file_path, secret FROM repo_files JOIN secrets ON contains(content, literal))
SELECT file_path, count(DISTINCT secret) AS n_secrets, count(DISTINCT db_id) AS n_databases,
    count(DISTINCT secret) FILTER (secret IN (SELECT secret FROM latest_rows)) AS n_current
FROM leaks JOIN (SELECT DISTINCT secret, db_id FROM config_rows) USING (secret)
GROUP BY file_path
