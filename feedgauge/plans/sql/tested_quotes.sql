-- Every quote, with the groups of the price rule that it meets.
SELECT *, place AS exchange_code, identifiant AS instrument_id, date_cotation AS quote_date,
    date_trunc('month', date_cotation)::DATE AS month,
    CASE asset_class WHEN 'actions' THEN 2 WHEN 'indices' THEN 7 WHEN 'fonds' THEN 3 END AS class_type,
    coalesce(cours_ouverture_trade, cours_cloture_trade, cours_plus_haut_trade,
        cours_plus_bas_trade, cours_cloture_mid) IS NOT NULL AS core,
    cours_cloture_bid + cours_cloture_ask IS NOT NULL AS closing_pair,
    best_bid + best_ask IS NOT NULL AS has_best_pair,
    asset_class IN ('actions', 'fonds') AND has_best_pair AS best_pair,
    asset_class IN ('actions', 'fonds') AND cours_ouverture_official IS NOT NULL AS official_open,
    asset_class = 'fonds' AND coalesce(cours_plus_haut_nav, cours_plus_bas_nav, valeur_fonds_issue,
        valeur_fonds_rp, reference_nav, provider_assets, provider_oustanding_shares) IS NOT NULL
        AS fund_fields,
    core OR closing_pair OR best_pair OR official_open OR fund_fields AS priced,
    place IS NOT NULL AND identifiant IS NOT NULL AND date_cotation IS NOT NULL AS keyed
FROM quotes
