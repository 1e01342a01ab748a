SELECT * FROM (
    SELECT db_id, object_id, unnest([0, 1, 2, 3]) AS section, unnest([
        'SET ANSI_NULLS ' || if(uses_ansi_nulls IS FALSE, 'OFF', 'ON'),
        'SET QUOTED_IDENTIFIER ' || if(uses_quoted_identifier IS FALSE, 'OFF', 'ON'),
        coalesce(trim(definition, e' \t\r\n'), '-- definition not readable'),
        CASE WHEN is_disabled AND kind = 'DT'
                THEN format('DISABLE TRIGGER {} ON DATABASE', quoted_name)
            WHEN is_disabled AND kind = 'TR'
                THEN format('DISABLE TRIGGER {} ON {}', full_name, parent_full_name) END
    ]) AS statement
    FROM scripted_objects WHERE kind IN ('V', 'P', 'FN', 'IF', 'TF', 'TR', 'DT')
)
WHERE statement IS NOT NULL
