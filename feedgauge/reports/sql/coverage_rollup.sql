SELECT asset_class, month,
    CASE grouping(region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'world' END AS level,
    region, country, count(DISTINCT instrument_id) AS n_instruments,
    count(DISTINCT exchange_code) AS n_exchanges
FROM (
    SELECT asset_class, month, instrument_id, exchange_code, coalesce(region, 'other') AS region,
        libelle_code_vdf_num_pays_en AS country
    FROM priced_quotes
    JOIN exchanges ON code_place_vdf = exchange_code
    JOIN countries ON code_vdf_num_pays = domicile
    LEFT JOIN report_regions r ON r.country = libelle_code_vdf_num_pays_en
    WHERE libelle_code_vdf_num_pays_en IS NOT NULL
)
GROUP BY asset_class, month, ROLLUP (region, country)
