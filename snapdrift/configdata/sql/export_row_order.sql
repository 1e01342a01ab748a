-- Each value is replaced by its rank, so that a list of numbers can serve as any table's sort key.
WITH keys AS (
    SELECT db_id, object_id, list({'name': lower(column_name), 'sign': if(is_descending, -1, 1)}
        ORDER BY key_ordinal, index_column_id) AS key_steps
    FROM primary_key_columns GROUP BY ALL
),
orders AS (
    SELECT db_id, object_id, value_columns,
        [{'name': name, 'sign': 1} FOR name IN ordered IF name IN value_columns] AS explicit,
        [step FOR step IN key_steps IF step.name IN value_columns] AS by_key,
        CASE WHEN len(explicit) > 0 THEN 'explicit' WHEN len(by_key) > 0 THEN 'primary_key'
            ELSE 'all_columns' END AS order_rule,
        CASE order_rule WHEN 'explicit' THEN explicit WHEN 'primary_key' THEN by_key
            ELSE [{'name': name, 'sign': 1} FOR name IN exported] END AS steps
    FROM config_tables LEFT JOIN keys USING (db_id, object_id)
),
ranked AS (
    SELECT db_id, object_id, captured_on, entry_no, entry_key, [
        rank() OVER (ORDER BY entry_no NULLS FIRST), rank() OVER (ORDER BY entry_key NULLS FIRST),
        rank() OVER (ORDER BY text_value NULLS FIRST), rank() OVER (ORDER BY amount NULLS FIRST),
        rank() OVER (ORDER BY ratio NULLS FIRST), rank() OVER (ORDER BY is_enabled NULLS FIRST),
        rank() OVER (ORDER BY valid_from NULLS FIRST),
        rank() OVER (ORDER BY changed_at NULLS FIRST), rank() OVER (ORDER BY row_guid NULLS FIRST),
        rank() OVER (ORDER BY payload NULLS FIRST), rank() OVER (ORDER BY secret NULLS FIRST)
    ] AS ranks
    FROM config_rows
)
SELECT db_id, object_id, captured_on,
    row_number() OVER (PARTITION BY db_id, object_id, captured_on ORDER BY sort_key, ranks)
        AS row_no,
    order_rule, entry_no, entry_key
FROM (
    SELECT *, [step.sign * ranks[list_position(value_columns, step.name)] FOR step IN steps]
        AS sort_key
    FROM ranked JOIN orders USING (db_id, object_id)
)
