SELECT log_id, log_level FROM log_rows
