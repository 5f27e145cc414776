SELECT instrument_type, count(DISTINCT code_valoren) AS n_listed,
    count(DISTINCT code_valoren) FILTER (asset_class = 'actions') AS n_in_actions,
    count(DISTINCT code_valoren) FILTER (asset_class = 'indices') AS n_in_indices,
    count(DISTINCT code_valoren) FILTER (asset_class = 'fonds') AS n_in_fonds,
    n_listed - count(DISTINCT instrument_id) AS n_unpriced,
    count(DISTINCT instrument_id) / n_listed AS priced_share
FROM instruments LEFT JOIN (
    SELECT DISTINCT asset_class, instrument_id FROM tested_quotes
    WHERE priced AND quote_date BETWEEN DATE '2023-06-05' AND DATE '2024-06-04'
) ON instrument_id = code_valoren
WHERE code_valoren IS NOT NULL GROUP BY instrument_type
