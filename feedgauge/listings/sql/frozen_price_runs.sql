WITH closes AS (
    SELECT asset_class, exchange_code, instrument_id, quote_date, max(cours_cloture_trade) AS close_price
    FROM tested_quotes WHERE keyed AND NOT isnan(cours_cloture_trade) GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY asset_class, exchange_code, instrument_id ORDER BY quote_date)
        - row_number() OVER (PARTITION BY asset_class, exchange_code, instrument_id, close_price
            ORDER BY quote_date) AS island
    FROM closes
)
SELECT asset_class, exchange_code, instrument_id, min(quote_date) AS first_date,
    max(quote_date) AS last_date, count(*) AS n_dates, close_price
FROM islands GROUP BY asset_class, exchange_code, instrument_id, close_price, island
HAVING count(*) >= 5
