SELECT day AS report_date, asset_class, exchange_code, quote_date,
    count(DISTINCT instrument_id) AS n_instruments
FROM counted_quotes JOIN year_weekdays ON quote_date BETWEEN day - 15 AND day
WHERE day >= DATE '2024-04-01' AND coalesce(date_loading <= day, true)
GROUP BY ALL
