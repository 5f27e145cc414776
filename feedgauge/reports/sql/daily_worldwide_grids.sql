SELECT asset_class,
    row_number() OVER (PARTITION BY asset_class ORDER BY country, exchange_code, exchange_name)::INT
        AS row_no,
    * EXCLUDE (asset_class, region)
FROM daily_grid WHERE asset_class != 'actions'
