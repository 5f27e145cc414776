WITH counts AS (
    SELECT asset_class, exchange_code, month, count(DISTINCT instrument_id) AS n
    FROM year_quotes GROUP BY ALL
), grid AS (
    SELECT DISTINCT asset_class, exchange_code,
        unnest(generate_series(DATE '2023-06-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month
    FROM counts
), compared AS (
    SELECT asset_class, exchange_code, month, coalesce(lag(n) OVER feed, 0) AS n_before,
        coalesce(n, 0) AS n_instruments, count(n) OVER feed AS n_active_months
    FROM grid LEFT JOIN counts USING (asset_class, exchange_code, month)
    WINDOW feed AS (PARTITION BY asset_class, exchange_code ORDER BY month)
)
SELECT asset_class, exchange_code, month,
    CASE WHEN n_instruments = 0 THEN 'disappeared' WHEN n_active_months > 1 THEN 'returned'
        ELSE 'appeared' END AS event,
    n_before, n_instruments
FROM compared WHERE month >= DATE '2023-07-01' AND (n_before = 0) != (n_instruments = 0)
