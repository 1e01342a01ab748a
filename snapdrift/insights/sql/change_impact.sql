WITH RECURSIVE nodes AS (
    SELECT db_id, object_id, lower(full_name) AS name,
        if(kind = 'U', NULL, lower(definition)) AS text
    FROM user_objects WHERE kind IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR', 'DT')
),
uses AS (
    SELECT db_id, o.object_id, m.object_id AS user_id FROM nodes o JOIN nodes m USING (db_id)
    WHERE m.object_id <> o.object_id AND contains(m.text, o.name)
        AND contains(replace(m.text, o.name || ']', ' '), o.name)
),
reached(db_id, object_id, user_id, distance) USING KEY (db_id, object_id, user_id) AS (
    SELECT *, 1 FROM uses
    UNION ALL
    SELECT r.db_id, r.object_id, u.user_id, r.distance + 1
    FROM reached r
    JOIN uses u ON u.db_id = r.db_id AND u.object_id = r.user_id AND u.user_id <> r.object_id
    ANTI JOIN recurring.reached k
        ON k.db_id = r.db_id AND k.object_id = r.object_id AND k.user_id = u.user_id
)
SELECT db_id, object_id, count(*) FILTER (distance = 1) AS n_direct, count(distance) AS n_total,
    coalesce(max(distance), 0) AS max_distance
FROM nodes LEFT JOIN reached USING (db_id, object_id)
GROUP BY ALL
