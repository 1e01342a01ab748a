SELECT server_id, scope_name, file_path, object_type, length(content) AS n_chars,
    sha256(text) AS text_hash
FROM snapshot_files
