WITH RECURSIVE links AS (
    SELECT l.*, r.src IS NOT NULL AS is_deferred
    FROM table_links l
    LEFT JOIN table_reach r ON r.db_id = l.db_id AND src = referenced_id AND dst = parent_id
),
levels(db_id, object_id, level) AS (
    SELECT db_id, object_id, 0 FROM user_tables
    UNION
    SELECT l.db_id, parent_id, level + 1
    FROM levels v JOIN links l ON l.db_id = v.db_id AND referenced_id = object_id
    WHERE NOT is_deferred
),
neighbours AS (
    SELECT db_id, parent_id AS object_id, referenced_id AS other_id FROM links
    UNION SELECT db_id, referenced_id, parent_id FROM links
),
connected(db_id, object_id, origin_id) AS (
    SELECT db_id, object_id, object_id FROM user_tables
    UNION
    SELECT db_id, other_id, origin_id FROM connected JOIN neighbours USING (db_id, object_id)
    WHERE origin_id < other_id
)
SELECT db_id, object_id, load_level, coalesce(n_deferred, 0) AS n_deferred, cluster_id
FROM (SELECT db_id, object_id, max(level) AS load_level FROM levels GROUP BY ALL)
NATURAL JOIN (SELECT db_id, object_id, min(origin_id) AS cluster_id FROM connected GROUP BY ALL)
NATURAL LEFT JOIN (SELECT db_id, parent_id AS object_id, count(*) AS n_deferred
    FROM links WHERE is_deferred GROUP BY ALL)
