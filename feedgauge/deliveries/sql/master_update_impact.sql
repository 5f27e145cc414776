WITH versions AS (
    SELECT code_valoren, instrument_type, date_maj, true AS held, 0 AS file_id, 0 AS line_no
    FROM instruments
    UNION ALL
    SELECT code_valoren, instrument_type, date_maj, false, file_id, line_no FROM master_lines
), new_master AS (
    SELECT DISTINCT ON (code_valoren) * FROM versions
    ORDER BY date_maj DESC NULLS LAST, held DESC, file_id DESC, line_no DESC,
        instrument_type DESC NULLS LAST
), judged AS (
    SELECT DISTINCT asset_class, exchange_code, quote_date, instrument_id,
        EXISTS (SELECT 1 FROM instruments
            WHERE code_valoren = instrument_id AND instrument_type = class_type) AS by_old,
        EXISTS (SELECT 1 FROM new_master
            WHERE code_valoren = instrument_id AND instrument_type = class_type) AS by_new
    FROM priced_quotes
    WHERE shard_year = 2024 AND isodow(quote_date) <= 5
        AND quote_date BETWEEN '2024-05-20' AND '2024-06-04'
)
SELECT asset_class, exchange_code, quote_date, count(*) FILTER (by_old) AS n_before,
    count(*) FILTER (by_new) AS n_after, count(*) FILTER (NOT by_old) AS n_gained,
    count(*) FILTER (NOT by_new) AS n_lost
FROM judged WHERE by_old OR by_new GROUP BY ALL
