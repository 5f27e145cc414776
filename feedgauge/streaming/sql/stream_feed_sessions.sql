WITH days AS (
    SELECT asset_class, exchange_code, quote_date,
        count(*) OVER (PARTITION BY asset_class, exchange_code ORDER BY quote_date
            RANGE INTERVAL 4 DAYS PRECEDING) = 1 AS opens
    FROM priced_quotes GROUP BY asset_class, exchange_code, quote_date
), sessions AS (
    SELECT *, max(quote_date) FILTER (opens)
        OVER (PARTITION BY asset_class, exchange_code ORDER BY quote_date) AS first_date
    FROM days
)
SELECT asset_class, exchange_code, first_date, max(quote_date) AS last_date, count(*) AS n_dates,
    (SELECT max(quote_date) FROM days) - max(quote_date) > 4 AS stopped
FROM sessions GROUP BY asset_class, exchange_code, first_date
