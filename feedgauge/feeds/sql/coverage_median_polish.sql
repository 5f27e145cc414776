WITH RECURSIVE polished AS (
    SELECT asset_class, exchange_code, quote_date, day_no, n_instruments, 0 AS step,
        ln(n_instruments) AS residual
    FROM feed_series WHERE n_instruments > 0
    UNION ALL
    SELECT asset_class, exchange_code, quote_date, day_no, n_instruments, step + 1,
        residual - median(residual) OVER (PARTITION BY asset_class, IF(step % 2 = 0, exchange_code, day_no))
    FROM polished WHERE step < 10
)
SELECT asset_class, exchange_code, quote_date, n_instruments,
    n_instruments / exp(residual) AS expected, exp(residual) AS ratio
FROM polished WHERE step = 10
