SELECT coalesce(object_type, '') AS object_type, grouping(d.object_type) = 1 AS is_total,
    count(*) AS n_rows, coalesce(sum(strlen(content)), 0)::BIGINT AS n_bytes
FROM deliveries d GROUP BY ROLLUP (d.object_type)
