WITH priced AS (
    SELECT asset_class, place, identifiant, date_cotation, true AS is_old FROM priced_quotes
    UNION ALL
    SELECT asset_class, place, identifiant, date_cotation, false FROM quote_lines
    WHERE is_valid AND (coalesce(cours_cloture_trade, cours_cloture_bid + cours_cloture_ask) IS NOT NULL
        OR (asset_class = 'fonds' AND reference_nav IS NOT NULL))
)
SELECT asset_class, place AS exchange_code, date_cotation AS quote_date,
    count(DISTINCT identifiant) FILTER (is_old) AS n_before, count(DISTINCT identifiant) AS n_after
FROM priced JOIN instruments ON code_valoren = identifiant
    AND instrument_type = CASE asset_class WHEN 'actions' THEN 2 WHEN 'indices' THEN 7 WHEN 'fonds' THEN 3 END
WHERE place IS NOT NULL AND isodow(date_cotation) <= 5
    AND date_cotation BETWEEN DATE '2024-05-27' AND DATE '2024-06-11'
GROUP BY ALL
