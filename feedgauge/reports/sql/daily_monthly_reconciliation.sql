WITH reasons AS (
    SELECT CASE instrument_type WHEN 2 THEN 'actions' WHEN 7 THEN 'indices' WHEN 3 THEN 'fonds' END
            AS report_class,
        exchange_code, month, instrument_id,
        min(CASE
            WHEN instrument_type = class_type AND priced THEN IF(isodow(quote_date) <= 5, 1, 2)
            WHEN instrument_type = 7 AND asset_class = 'indices' AND has_best_pair THEN 3
            WHEN instrument_type = 7 AND asset_class = 'actions' AND priced THEN 4
        END) AS reason
    FROM tested_quotes JOIN instruments ON code_valoren = instrument_id
    WHERE keyed AND quote_date BETWEEN DATE '2023-06-05' AND DATE '2024-06-04'
    GROUP BY ALL
)
SELECT report_class AS asset_class, exchange_code, month,
    count(*) FILTER (reason = 1) AS n_daily, count(*) FILTER (reason = 2) AS n_weekend,
    count(*) FILTER (reason = 3) AS n_best_pair, count(*) FILTER (reason = 4) AS n_equity_shard,
    count(*) AS n_monthly
FROM reasons WHERE reason IS NOT NULL
GROUP BY ALL
