WITH named AS (
    SELECT db_id, object_id, lower(dotted_name) AS table_key, excluded || masked AS hidden
    FROM config_tables
    QUALIFY object_id = min(object_id) OVER (PARTITION BY db_id, lower(dotted_name))
),
sides AS (
    SELECT prod_db_id, test_db_id, p.table_key, p.hidden || t.hidden AS hidden,
        unnest([p.db_id, t.db_id]) AS db_id, unnest([p.object_id, t.object_id]) AS object_id
    FROM twins
    JOIN named p ON p.db_id = prod_db_id
    JOIN named t ON t.db_id = test_db_id AND t.table_key = p.table_key
),
copies AS (
    SELECT prod_db_id, test_db_id, table_key,
        count(captured_on) FILTER (db_id = prod_db_id) AS n_prod,
        count(captured_on) FILTER (db_id = test_db_id) AS n_test
    FROM sides LEFT JOIN latest_rows USING (db_id, object_id)
    GROUP BY prod_db_id, test_db_id, table_key,
        if('entry_no' IN hidden, NULL, entry_no), if('entry_key' IN hidden, NULL, entry_key),
        if('text_value' IN hidden, NULL, text_value), if('amount' IN hidden, NULL, amount),
        if('ratio' IN hidden, NULL, ratio), if('is_enabled' IN hidden, NULL, is_enabled),
        if('valid_from' IN hidden, NULL, valid_from), if('changed_at' IN hidden, NULL, changed_at),
        if('row_guid' IN hidden, NULL, row_guid), if('payload' IN hidden, NULL, payload),
        if('secret' IN hidden, NULL, secret)
)
SELECT prod_db_id, test_db_id, table_key, sum(least(n_prod, n_test))::BIGINT AS n_same,
    sum(n_prod)::BIGINT - n_same AS n_only_prod, sum(n_test)::BIGINT - n_same AS n_only_test
FROM copies GROUP BY prod_db_id, test_db_id, table_key
