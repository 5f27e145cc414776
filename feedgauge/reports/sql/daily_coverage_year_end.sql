SELECT asset_class, exchange_code, quote_date, count(DISTINCT instrument_id) AS n_instruments,
    count(DISTINCT instrument_id) FILTER (shard_year = 2024) AS n_current_year
FROM counted_quotes
WHERE shard_year IN (2023, 2024) AND quote_date BETWEEN DATE '2023-12-24' AND DATE '2024-01-08'
GROUP BY ALL
