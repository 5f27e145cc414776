WITH listings AS (
    SELECT asset_class, exchange_code, instrument_id, max(quote_date) AS last_priced
    FROM priced_quotes WHERE quote_date <= DATE '2024-06-04' GROUP BY ALL
), recent AS (
    SELECT * FROM listings WHERE last_priced >= DATE '2024-05-20'
)
SELECT *, (DATE '2024-06-04' - last_priced)::INT AS days_stale,
    EXISTS (SELECT 1 FROM recent r WHERE r.asset_class = l.asset_class AND r.exchange_code = l.exchange_code)
        AS feed_alive,
    instrument_id IN (SELECT instrument_id FROM recent) AS priced_elsewhere
FROM listings l WHERE last_priced < DATE '2024-05-20'
