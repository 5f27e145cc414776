WITH names AS (
    SELECT DISTINCT libelle, regexp_replace(libelle, '[^\pL\pN_. -]', '_', 'g') AS replaced,
        regexp_full_match(replaced, '[_ ]*') AS is_fallback,
        IF(is_fallback, 'empty_name_', replaced) AS safe_name
    FROM instruments WHERE libelle IS NOT NULL
)
SELECT libelle, safe_name, is_fallback, count(*) OVER (PARTITION BY safe_name) AS n_sharing,
    safe_name || IF(is_fallback, sha256(libelle), '') AS file_name
FROM names
