SELECT * FROM file_statuses
