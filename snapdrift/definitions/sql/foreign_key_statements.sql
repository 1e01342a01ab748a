WITH pairs AS (
    SELECT db_id, object_id, string_agg(parent_quoted, ', ' ORDER BY ordinal) AS own,
        string_agg(referenced_quoted, ', ' ORDER BY ordinal) AS other
    FROM foreign_key_pairs
    GROUP BY db_id, object_id HAVING count(parent_quoted || referenced_quoted) = count(*)
),
actions AS (SELECT unnest(['CASCADE', 'SET_NULL', 'SET_DEFAULT']) AS action)
SELECT f.db_id, f.object_id AS fk_id,
    concat('ALTER TABLE ', p.full_name,
        if(f.fk_info.is_not_trusted, ' WITH NOCHECK ADD ', ' WITH CHECK ADD '),
        if(f.is_system_named, '', format('CONSTRAINT {} ', f.quoted_name)),
        format(e'FOREIGN KEY ({})\r\n    REFERENCES {} ({})', own, r.full_name, other),
        ' ON DELETE ' || replace(d.action, '_', ' '), ' ON UPDATE ' || replace(u.action, '_', ' '),
        if(f.is_disabled AND NOT f.is_system_named,
            format(e';\r\nALTER TABLE {} NOCHECK CONSTRAINT {}', p.full_name, f.quoted_name), '')
    ) AS statement
FROM all_objects f
JOIN pairs USING (db_id, object_id)
JOIN user_tables p ON p.db_id = f.db_id AND p.object_id = f.parent_id
JOIN all_objects r ON r.db_id = f.db_id AND r.object_id = f.referenced_id
LEFT JOIN actions d ON d.action = f.fk_info.delete_action
LEFT JOIN actions u ON u.action = f.fk_info.update_action
WHERE f.kind = 'F'
