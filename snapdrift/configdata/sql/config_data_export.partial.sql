SELECT db_id, object_id, coalesce(n, 0) AS n_rows, if(n_rows > max_rows, 0, n_rows) AS n_inserts,
    array_to_string(['[' || name || ']' FOR name IN exported], ', ') AS column_list,
    array_to_string(['[' || name || ']' FOR name IN exported IF name IN masked], ', ')
        AS masked_list
FROM config_tables
JOIN active_sources USING (db_id)
LEFT JOIN (SELECT db_id, object_id, count(*) AS n FROM latest_rows GROUP BY ALL)
    USING (db_id, object_id)
