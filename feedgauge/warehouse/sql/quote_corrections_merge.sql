SELECT asset_class, exchange_code, instrument_id, quote_date, date_loading, cours_cloture_trade,
    count(DISTINCT date_loading) OVER versions AS n_loads
FROM tested_quotes WHERE keyed
WINDOW versions AS (PARTITION BY asset_class, exchange_code, instrument_id, quote_date)
QUALIFY row_number() OVER (
    versions ORDER BY date_loading DESC NULLS LAST, cours_cloture_trade DESC NULLS LAST) = 1
