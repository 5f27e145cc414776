SELECT * EXCLUDE (day_no), n_instruments / baseline AS ratio
FROM (
    SELECT *, median(n_instruments) OVER (PARTITION BY asset_class, exchange_code ORDER BY day_no
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS baseline
    FROM feed_series
)
WHERE day_no > 10 AND baseline >= 2 AND n_instruments < baseline / 2
