WITH files AS (
    SELECT text, split_part(path_key, '/', 1) AS folder,
        split_part(path_key, '/', 2) || '_' || side AS place,
        array_to_string(string_split(path_key, '/')[3:], '/') AS sub_path
    FROM (
        SELECT 'stored' AS side, path_key, text FROM stored_files
        UNION ALL SELECT 'snapshot', path_key, text FROM snapshot_files
    )
    WHERE split_part(path_key, '/', 2) IN ('prod', 'test') AND folder <> '_server'
        AND sub_path <> 'database.json' AND regexp_matches(sub_path, '\.(sql|jsonl|json|txt)$')
),
states AS (
    SELECT folder, sub_path,
        coalesce(list(DISTINCT text ORDER BY text) FILTER (place = 'test_stored'), []) AS a,
        coalesce(list(DISTINCT text ORDER BY text) FILTER (place = 'test_snapshot'), []) AS b,
        coalesce(list(DISTINCT text ORDER BY text) FILTER (place = 'prod_stored'), []) AS c,
        coalesce(list(DISTINCT text ORDER BY text) FILTER (place = 'prod_snapshot'), []) AS d
    FROM files
    WHERE folder IN (SELECT folder FROM files WHERE place = 'test_snapshot')
        AND folder IN (SELECT folder FROM files WHERE place = 'prod_snapshot')
    GROUP BY folder, sub_path
)
SELECT folder, sub_path,
    CASE WHEN b <> a THEN 'test_snapshot' WHEN c <> a THEN 'prod_stored'
        WHEN d <> a THEN 'prod_snapshot' END AS waiting_for,
    1 + (b <> a)::INT + (c <> a AND c <> b)::INT + (d <> a AND d <> b AND d <> c)::INT AS n_states,
    CASE WHEN b <> a THEN b = c AND c = d WHEN c <> a THEN c = d ELSE true END AS in_order
FROM states
