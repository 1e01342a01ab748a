SELECT db_id, row_number() OVER (PARTITION BY db_id ORDER BY stage, sub_path, object_id) AS step_no,
    stage, object_id, sub_path
FROM (
    SELECT db_id, object_id, sub_path,
        CASE WHEN kind = 'SC' THEN 1 WHEN kind = 'AT' THEN 2 WHEN kind = 'TT' THEN 3
            WHEN kind = 'SO' THEN 4
            WHEN kind = 'U' AND EXISTS (SELECT 1 FROM sys_objects h
                WHERE h.db_id = o.db_id AND h.history_id = o.object_id) THEN 5
            WHEN kind = 'U' THEN 6 WHEN kind = 'V' THEN 7 WHEN kind IN ('FN', 'IF', 'TF') THEN 8
            WHEN kind = 'P' THEN 9 WHEN kind IN ('TR', 'DT') THEN 10 ELSE 11 END AS stage
    FROM scripted_objects o
    UNION ALL
    SELECT db_id, object_id, sub_path, 12 FROM config_tables
)
