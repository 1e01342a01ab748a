SELECT o.db_id, o.object_id, o.kind, if(o.kind = 'DT', NULL, o.schema_name) AS schema_name,
    o.object_name, p.dotted_name AS parent_name, h.dotted_name AS history_name,
    o.history_id IS NOT NULL AS is_versioned,
    if(o.kind IN ('TR', 'DT'), o.is_disabled, NULL) AS is_disabled,
    o.uses_ansi_nulls IS NOT FALSE AS uses_ansi_nulls,
    o.uses_quoted_identifier IS NOT FALSE AS uses_quoted_identifier,
    if(o.kind = 'U', NULL, o.definition IS NOT NULL) AS is_readable
FROM user_objects o
LEFT JOIN all_objects p ON p.db_id = o.db_id AND p.object_id = o.parent_id
LEFT JOIN all_objects h ON h.db_id = o.db_id AND h.object_id = o.history_id
WHERE o.kind IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR', 'DT')
