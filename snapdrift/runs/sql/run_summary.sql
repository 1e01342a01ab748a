SELECT run_id, server_id, n_warnings, n_errors, n_writer_errors, status,
    floor((epoch_us(finished_at) - epoch_us(started_at)) / 1e6)::BIGINT AS duration_s
FROM closed_runs
