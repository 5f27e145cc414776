WITH opinions AS (
    SELECT DISTINCT ON (data_path, code_valoren) data_path, code_valoren,
        instrument_type::TEXT AS instrument_type, libelle, actif::TEXT AS actif
    FROM master_lines
    WHERE code_valoren IS NOT NULL AND file_id IN (SELECT file_id FROM current_master_files)
    ORDER BY line_no DESC
)
SELECT code_valoren, attribute, value, data_path, count(*) OVER question AS n_asked,
    count(*) OVER (PARTITION BY code_valoren, attribute, value) AS n_suppliers
FROM opinions UNPIVOT (value FOR attribute IN (instrument_type, libelle, actif))
WINDOW question AS (PARTITION BY code_valoren, attribute)
QUALIFY count(DISTINCT value) OVER question > 1
