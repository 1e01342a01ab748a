SELECT path_key, action,
    if(action = 'written', sha256(replace(text, chr(10), chr(13) || chr(10))), NULL) AS written_hash
FROM sync_actions
