SELECT *,
    CASE WHEN count(*) OVER (PARTITION BY db_id, lower(file_path)) > 1 THEN 'database'
        WHEN count(*) OVER (PARTITION BY lower(file_path)) > 1 THEN 'fleet' END AS collision
FROM (
    SELECT db_id, object_id, base_path || sub_path AS file_path, object_type
    FROM scripted_objects JOIN active_sources USING (db_id)
)
