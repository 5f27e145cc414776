-- The daily report's cells, joined first and counted afterwards.
SELECT asset_class, IF(asset_class = 'actions', r.region, 'world') AS region, country,
    exchange_code, exchange_name, quote_date, count(DISTINCT instrument_id) AS n_instruments
FROM counted_quotes
JOIN exchange_labels USING (exchange_code)
LEFT JOIN report_regions r USING (country)
WHERE shard_year = 2024 AND quote_date BETWEEN DATE '2024-05-20' AND DATE '2024-06-04'
    AND (asset_class != 'actions' OR r.region IS NOT NULL)
GROUP BY ALL
