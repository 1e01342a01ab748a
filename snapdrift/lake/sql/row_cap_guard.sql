SELECT table_name, n_rows, n_rows > 10000 AS is_skipped FROM lake_sizes
