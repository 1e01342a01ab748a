SELECT db_id, object_id, kind,
    CASE kind
        WHEN 'SC' THEN concat('CREATE SCHEMA ', quoted_name,
            ' AUTHORIZATION [' || replace(owner_name, ']', ']]') || ']')
        WHEN 'AT' THEN format('CREATE TYPE {} FROM {} {}', full_name, base_type_text, definition)
        WHEN 'SN' THEN format('CREATE SYNONYM {} FOR {}', full_name, definition)
        ELSE format(replace(
            'CREATE SEQUENCE {} AS {}|START WITH {}|INCREMENT BY {}|MINVALUE {}|MAXVALUE {}|{}|{}',
            '|', e'\r\n    '),
            full_name, base_type_text, s.start_value, s.step_value, s.min_value, s.max_value,
            if(s.is_cycling, 'CYCLE', 'NO CYCLE'),
            if(s.is_cached, concat_ws(' ', 'CACHE', s.cache_size), 'NO CACHE'))
    END AS statement
FROM (SELECT *, sequence_info AS s FROM user_objects)
WHERE kind IN ('SC', 'AT', 'SN', 'SO')
