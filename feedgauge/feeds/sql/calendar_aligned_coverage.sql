SELECT asset_class, exchange_code, quote_date, n_instruments FROM feed_series
