WITH entangled AS (
    SELECT a.* FROM table_reach a
    JOIN table_reach b ON b.db_id = a.db_id AND b.src = a.dst AND b.dst = a.src
)
SELECT l.db_id, fk_id, parent_id, referenced_id, min(dst) AS group_id, count(*) AS n_tables
FROM table_links l JOIN entangled e ON e.db_id = l.db_id AND src = parent_id
GROUP BY l.db_id, fk_id, parent_id, referenced_id HAVING bool_or(dst = referenced_id)
