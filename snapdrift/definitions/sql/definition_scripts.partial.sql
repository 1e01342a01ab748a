SELECT db_id, object_id, sub_path,
    CASE WHEN kind IN ('SC', 'AT', 'TT', 'SO', 'SN') THEN 1 ELSE
        3 + (kind IN ('TR', 'DT') AND is_disabled)::INT
        + (SELECT count(*) FROM real_indexes i
            WHERE i.db_id = o.db_id AND i.object_id = o.object_id AND o.kind IN ('U', 'V')
                AND NOT is_primary_key AND NOT is_unique_constraint)
        + (SELECT count(*) FROM sys_objects f
            JOIN sys_objects r ON r.db_id = f.db_id AND r.object_id = f.referenced_id
            WHERE f.db_id = o.db_id AND f.parent_id = o.object_id AND f.kind = 'F' AND o.kind = 'U')
        + (SELECT count(*) FROM sys_objects c
            WHERE c.db_id = o.db_id AND c.parent_id = o.object_id AND c.kind = 'C' AND o.kind = 'U'
                AND c.is_disabled AND NOT c.is_system_named)
        + (SELECT count(*) FROM all_properties p
            LEFT JOIN sys_columns USING (db_id, object_id, column_id)
            WHERE p.db_id = o.db_id AND p.object_id = o.object_id AND o.kind <> 'DT'
                AND (p.column_id = 0 OR column_name IS NOT NULL))
    END AS n_statements
FROM scripted_objects o
