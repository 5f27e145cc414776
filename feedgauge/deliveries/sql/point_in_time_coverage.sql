WITH observed AS (
    SELECT DISTINCT ON (code_valoren, day) code_valoren, instrument_type,
        try_cast(right(folder, 10) AS DATE) AS day
    FROM master_lines WHERE instrument_type IS NOT NULL AND day IS NOT NULL
    ORDER BY file_ctime DESC, file_id DESC, line_no DESC
), recent AS (
    SELECT *, EXISTS (
        SELECT 1 FROM instruments WHERE code_valoren = instrument_id AND instrument_type = class_type
    ) AS listed
    FROM year_quotes WHERE quote_date >= DATE '2024-05-20' AND isodow(quote_date) <= 5
)
SELECT asset_class, exchange_code, quote_date,
    count(DISTINCT instrument_id) FILTER (listed) AS n_by_master,
    count(DISTINCT instrument_id) FILTER (IF(day IS NULL, listed, instrument_type = class_type))
        AS n_by_history
FROM recent ASOF LEFT JOIN observed ON code_valoren = instrument_id AND quote_date >= day
GROUP BY ALL HAVING n_by_master + n_by_history > 0
