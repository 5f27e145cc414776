SELECT asset_class, exchange_code, day AS window_end,
    count(DISTINCT instrument_id) AS n_instruments, count(DISTINCT quote_date) AS n_days
FROM priced_quotes JOIN year_days ON quote_date BETWEEN day - 15 AND day
GROUP BY ALL
