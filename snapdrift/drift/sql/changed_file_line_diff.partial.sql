SELECT server_id, scope_name, file_path FROM changed_files
