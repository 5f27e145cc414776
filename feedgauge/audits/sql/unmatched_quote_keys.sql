WITH used AS (
    SELECT 'instrument' AS kind, identifiant AS code, date_cotation FROM quotes
    UNION ALL SELECT 'exchange', place, date_cotation FROM quotes
), described AS (
    SELECT 'instrument' AS kind, code_valoren AS code, count(DISTINCT instrument_type) AS n
    FROM instruments GROUP BY code_valoren
    UNION ALL
    SELECT 'exchange', code_place_vdf, count(DISTINCT domicile || ':' || nom_long)
    FROM exchanges GROUP BY code_place_vdf
)
SELECT kind, code,
    CASE WHEN n IS NULL THEN 'unknown' WHEN n = 0 THEN 'incomplete' ELSE 'ambiguous' END AS problem,
    count(*) AS n_rows, min(date_cotation) AS first_date, max(date_cotation) AS last_date
FROM used LEFT JOIN described USING (kind, code)
WHERE code IS NOT NULL AND n IS DISTINCT FROM 1
GROUP BY ALL
