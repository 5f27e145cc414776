WITH newest AS (
    SELECT DISTINCT ON (data_path, folder) * FROM parsed_files WHERE is_master AND is_delivery
    ORDER BY file_ctime DESC, file_name DESC
), steps AS (
    SELECT data_path, folder, lag(folder) OVER supplier AS previous_folder, file_id AS new_file,
        lag(file_id) OVER supplier AS old_file
    FROM newest WHERE has_master_layout
    WINDOW supplier AS (PARTITION BY data_path ORDER BY folder)
    QUALIFY old_file IS NOT NULL
), contents AS (
    SELECT DISTINCT ON (file_id, code_valoren) file_id, code_valoren, instrument_type, libelle, nominal, actif
    FROM master_lines WHERE code_valoren IS NOT NULL ORDER BY line_no DESC
)
SELECT data_path, folder, previous_folder, code_valoren,
    CASE WHEN o.file_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed'
        WHEN o.instrument_type IS DISTINCT FROM n.instrument_type THEN 'retyped'
        WHEN o.libelle IS DISTINCT FROM n.libelle OR o.nominal IS DISTINCT FROM n.nominal
            OR o.actif IS DISTINCT FROM n.actif THEN 'modified' END AS change,
    o.instrument_type AS old_type, n.instrument_type AS new_type
FROM (SELECT * FROM steps JOIN contents ON file_id = old_file) o
FULL JOIN (SELECT * FROM steps JOIN contents ON file_id = new_file) n
    USING (data_path, folder, previous_folder, code_valoren)
WHERE change IS NOT NULL
