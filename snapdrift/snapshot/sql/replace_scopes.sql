WITH runs AS (
    SELECT server_id, scope_name, max(run_id) AS new_run,
        max(run_id) FILTER (received_at < TIMESTAMP '2025-03-30') AS old_run
    FROM deliveries GROUP BY ALL
),
old AS (SELECT * FROM delivered_files NATURAL JOIN runs WHERE run_id = old_run),
new AS (SELECT * FROM delivered_files NATURAL JOIN runs WHERE run_id = new_run),
early AS (
    SELECT DISTINCT server_id, scope_name, run_id, file_path FROM deliveries
    WHERE received_at < TIMESTAMP '2025-03-30'
)
SELECT server_id, scope_name, file_path,
    CASE WHEN o.old_run = o.new_run THEN 'kept' WHEN o.text IS NULL THEN 'added'
        WHEN n.text IS NULL THEN 'dropped' WHEN o.text = n.text THEN 'same'
        ELSE 'changed' END AS effect,
    if(effect = 'kept', o.run_id, n.run_id) AS run_id
FROM (SELECT * FROM old NATURAL JOIN early) o
FULL JOIN (SELECT * FROM new WHERE new_run IS DISTINCT FROM old_run) n
    USING (server_id, scope_name, file_path)
