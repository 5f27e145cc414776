SELECT asset_class, exchange_code, min(quote_date) FILTER (n_instruments = 0) AS first_day,
    max(quote_date) AS last_day, count(*) - 1 AS n_weekdays, max(n_instruments) AS n_before,
    max(quote_date) = DATE '2024-06-04' AS ongoing
FROM (
    SELECT *, count(*) FILTER (n_instruments > 0)
        OVER (PARTITION BY asset_class, exchange_code ORDER BY quote_date) AS n_active_days
    FROM feed_series
)
WHERE n_active_days > 0
GROUP BY asset_class, exchange_code, n_active_days HAVING count(*) > 1
