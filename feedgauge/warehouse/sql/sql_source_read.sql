SELECT asset_class, date_cotation AS quote_date, identifiant AS instrument_id, place AS exchange_code
FROM quotes
WHERE identifiant IS NOT NULL AND date_cotation BETWEEN DATE '2023-06-05' AND DATE '2024-06-04'
GROUP BY ALL
