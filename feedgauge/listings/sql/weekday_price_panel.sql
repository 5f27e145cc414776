WITH candidates AS (
    SELECT *, quote_date + age::INT AS panel_date, age::INT AS age_days
    FROM tested_quotes, range(16) AS ages(age)
    WHERE keyed AND cours_cloture_trade > 0 AND isfinite(cours_cloture_trade)
)
SELECT asset_class, exchange_code, instrument_id, panel_date, quote_date AS price_date,
    cours_cloture_trade AS close_price, age_days
FROM candidates
WHERE panel_date BETWEEN '2023-06-05' AND '2024-06-04' AND isodow(panel_date) <= 5
QUALIFY row_number() OVER (PARTITION BY asset_class, exchange_code, instrument_id, panel_date
    ORDER BY age_days, date_loading DESC NULLS LAST, cours_cloture_trade DESC) = 1
