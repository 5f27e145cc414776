-- Each supplier's master snapshot that was changed last.
SELECT data_path, first(folder ORDER BY folder_ctime DESC, folder DESC) AS folder,
    max(folder) AS latest_name
FROM parsed_files WHERE is_master AND in_snapshot
GROUP BY data_path
