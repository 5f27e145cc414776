-- The monthly report's cells, joined first and counted afterwards.
SELECT CASE instrument_type WHEN 2 THEN 'actions' WHEN 7 THEN 'indices' ELSE 'fonds' END
        AS report_class,
    country, exchange_code, exchange_name, month, count(DISTINCT instrument_id) AS n_instruments
FROM tested_quotes
JOIN exchange_labels USING (exchange_code)
JOIN instruments ON code_valoren = instrument_id
WHERE shard_year IN (2023, 2024) AND quote_date BETWEEN DATE '2023-06-05' AND DATE '2024-06-04'
    AND (priced OR has_best_pair)
    AND (instrument_type = class_type OR (instrument_type = 7 AND asset_class = 'actions'))
GROUP BY ALL
