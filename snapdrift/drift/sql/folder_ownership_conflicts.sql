WITH pairs AS (
    SELECT folder, a.server_id AS server_a, b.server_id AS server_b
    FROM claims a JOIN claims b USING (folder) WHERE a.server_id < b.server_id
),
paths AS (
    SELECT folder, server_a, server_b, path_key, bool_or(server_id = server_a) AS in_a,
        bool_or(server_id = server_b) AS in_b, count(DISTINCT text) = 1 AS agrees
    FROM (SELECT *, unnest([server_a, server_b]) AS server_id FROM pairs)
    JOIN snapshot_files USING (server_id)
    WHERE starts_with(path_key, folder || '/')
    GROUP BY folder, server_a, server_b, path_key
)
SELECT folder, server_a, server_b,
    count(*) FILTER (NOT in_b) AS n_only_a, count(*) FILTER (NOT in_a) AS n_only_b,
    count(*) FILTER (in_a AND in_b AND agrees) AS n_agree,
    count(*) FILTER (in_a AND in_b AND NOT agrees) AS n_clash
FROM pairs NATURAL LEFT JOIN paths
GROUP BY ALL
