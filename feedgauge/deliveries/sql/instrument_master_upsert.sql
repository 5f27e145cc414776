WITH held AS (
    SELECT DISTINCT ON (code_valoren) * FROM instruments WHERE code_valoren IS NOT NULL
    ORDER BY date_maj DESC NULLS LAST, instrument_type DESC NULLS LAST, libelle DESC NULLS LAST
), incoming AS (
    SELECT DISTINCT ON (code_valoren) * FROM master_lines WHERE code_valoren IS NOT NULL
    ORDER BY date_maj DESC NULLS LAST, file_id DESC, line_no DESC
)
SELECT code_valoren,
    CASE WHEN h.code_valoren IS NULL THEN 'inserted'
        WHEN i.date_maj > coalesce(h.date_maj, '-infinity') THEN 'updated' ELSE 'kept' END AS action,
    IF(action = 'kept', h.instrument_type, i.instrument_type) AS instrument_type,
    IF(action = 'kept', h.libelle, i.libelle) AS libelle,
    IF(action = 'kept', h.date_maj, i.date_maj) AS date_maj
FROM held h FULL JOIN incoming i USING (code_valoren)
