SELECT server_id, scope_name, file_path
FROM fresh_paths JOIN server_profiles USING (server_id)
WHERE coalesce(mode, 'Export') IN ('Export', 'DriftCheck')
