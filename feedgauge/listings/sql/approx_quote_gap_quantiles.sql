SELECT asset_class, exchange_code, count(*) AS n_gaps, quantile_disc(gap, 0.5)::INT AS gap_p50,
    quantile_disc(gap, 0.9)::INT AS gap_p90, quantile_disc(gap, 0.99)::INT AS gap_p99
FROM (
    SELECT asset_class, exchange_code, quote_date - lag(quote_date)
        OVER (PARTITION BY asset_class, exchange_code, instrument_id ORDER BY quote_date) AS gap
    FROM priced_quotes
)
WHERE gap > 0 GROUP BY ALL
