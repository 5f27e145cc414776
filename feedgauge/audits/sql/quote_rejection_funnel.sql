SELECT asset_class, month, outcome, count(*) AS n_rows
FROM (
    SELECT asset_class, month, CASE
        WHEN quote_date IS NULL THEN 'no_date'
        WHEN isodow(quote_date) > 5 THEN 'weekend'
        WHEN instrument_id IS NULL THEN 'no_id'
        WHEN NOT priced THEN 'unpriced'
        WHEN NOT EXISTS (SELECT 1 FROM instruments WHERE code_valoren = instrument_id)
            THEN 'unknown_instrument'
        WHEN NOT EXISTS (SELECT 1 FROM instruments WHERE code_valoren = instrument_id
            AND instrument_type = class_type) THEN 'other_type'
        WHEN NOT EXISTS (SELECT 1 FROM exchanges WHERE code_place_vdf = place AND nom_long IS NOT NULL)
            THEN 'unknown_exchange'
        WHEN NOT EXISTS (SELECT 1 FROM exchange_labels l WHERE l.exchange_code = place)
            THEN 'unknown_country'
        ELSE 'counted' END AS outcome
    FROM tested_quotes
)
GROUP BY ALL
