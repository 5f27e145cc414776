-- The newest delivery of each supplier's newest master snapshot.
SELECT first(file_id ORDER BY file_ctime DESC, file_name DESC) AS file_id
FROM parsed_files JOIN newest_master_folders USING (data_path, folder)
WHERE is_delivery GROUP BY data_path
