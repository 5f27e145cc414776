SELECT region,
    row_number() OVER (PARTITION BY region ORDER BY country, exchange_code, exchange_name)::INT AS row_no,
    * EXCLUDE (asset_class, region)
FROM daily_grid WHERE asset_class = 'actions'
