SELECT server_id, scope_name, file_path, run_id, object_type, sha256(text) AS text_hash
FROM snapshot_files
