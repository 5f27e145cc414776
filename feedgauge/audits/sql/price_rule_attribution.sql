SELECT asset_class, exchange_code, price_group, count(*) AS n_days,
    count(*) FILTER (n_groups = 1) AS n_only
FROM (
    SELECT asset_class, exchange_code, price_group,
        count(*) OVER (PARTITION BY asset_class, exchange_code, instrument_id, quote_date) AS n_groups
    FROM priced_quotes
    UNPIVOT (met FOR price_group IN (core, closing_pair, best_pair, official_open, fund_fields))
    WHERE met GROUP BY asset_class, exchange_code, instrument_id, quote_date, price_group
)
GROUP BY ALL
