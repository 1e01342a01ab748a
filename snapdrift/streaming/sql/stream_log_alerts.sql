WITH alerts AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY server_id ORDER BY logged_at) AS pause
    FROM log_rows
    WHERE log_level IN ('WARN', 'ERROR') AND received_at <= logged_at + INTERVAL 24 HOUR
)
SELECT server_id, min(logged_at) AS first_at, max(logged_at) AS last_at,
    count(*) FILTER (log_level = 'WARN') AS n_warnings,
    count(*) FILTER (log_level = 'ERROR') AS n_errors, count(DISTINCT database_name) AS n_databases
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY server_id ORDER BY logged_at) AS incident
    FROM alerts
)
GROUP BY server_id, incident
