SELECT split_part(path_key, '/', -1) AS file_name, count(*) AS approx_count,
    (sum(count(*)) OVER ())::BIGINT AS n_reports
FROM drift_reports GROUP BY file_name
QUALIFY approx_count * 1000 >= n_reports
