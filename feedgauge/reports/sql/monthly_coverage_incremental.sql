SELECT asset_class, exchange_code, month, count(*) AS n_instruments, max(batch) AS last_changed
FROM (
    SELECT asset_class, exchange_code, month, instrument_id,
        first(date_trunc('quarter', date_loading)::DATE ORDER BY date_loading NULLS FIRST) AS batch
    FROM priced_quotes GROUP BY ALL
)
GROUP BY ALL
