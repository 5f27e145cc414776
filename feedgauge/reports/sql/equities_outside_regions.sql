WITH located AS (
    SELECT country, exchange_code, instrument_id,
        country IN (SELECT country FROM report_regions) AS listed
    FROM counted_quotes JOIN exchange_labels USING (exchange_code)
    WHERE asset_class = 'actions' AND shard_year = 2024
        AND quote_date BETWEEN DATE '2024-05-20' AND DATE '2024-06-04'
)
SELECT country, count(DISTINCT exchange_code) AS n_exchanges,
    count(DISTINCT instrument_id) AS n_instruments,
    count(DISTINCT instrument_id) FILTER (
        instrument_id NOT IN (SELECT instrument_id FROM located WHERE listed)) AS n_unseen
FROM located WHERE NOT listed
GROUP BY country
