SELECT asset_class, exchange_code, quote_date, count(DISTINCT instrument_id) AS n_instruments
FROM counted_quotes GROUP BY ALL
