SELECT db_id, object_id, captured_on,
    if('entry_no' IN hidden, NULL, entry_no) AS entry_no,
    if('entry_key' IN excluded, NULL, if('entry_key' IN masked, '***', entry_key)) AS entry_key,
    if('text_value' IN excluded, NULL, if('text_value' IN masked, '***', text_value)) AS text_value,
    if('amount' IN hidden, NULL, amount) AS amount,
    if('ratio' IN hidden, NULL, ratio) AS ratio,
    if('is_enabled' IN hidden, NULL, is_enabled) AS is_enabled,
    if('valid_from' IN hidden, NULL, valid_from) AS valid_from,
    if('changed_at' IN hidden, NULL, changed_at) AS changed_at,
    if('row_guid' IN hidden, NULL, row_guid) AS row_guid,
    if('payload' IN hidden, NULL, payload) AS payload,
    if('secret' IN excluded, NULL, if('secret' IN masked, '***', secret)) AS secret
FROM config_rows
JOIN (SELECT *, excluded || masked AS hidden FROM config_tables) USING (db_id, object_id)
