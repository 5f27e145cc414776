SELECT asset_class, exchange_code, instrument_id, min(quote_date) AS first_date, last_date,
    max(cours_cloture_trade) FILTER (quote_date = last_date AND NOT isnan(cours_cloture_trade)) AS last_close
FROM (
    SELECT *, max(quote_date) OVER (PARTITION BY asset_class, exchange_code, instrument_id) AS last_date
    FROM priced_quotes
)
GROUP BY ALL
