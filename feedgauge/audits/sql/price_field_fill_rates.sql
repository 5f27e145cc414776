SELECT asset_class, place AS exchange_code, date_trunc('month', date_cotation)::DATE AS month, field,
    count(*) AS n_rows, count(price) AS n_filled, count(price) / count(*) AS fill_rate
FROM quotes UNPIVOT INCLUDE NULLS (price FOR field IN (COLUMNS('^(cours|best|valeur|provider)_|_nav$')))
WHERE place IS NOT NULL AND date_cotation IS NOT NULL
GROUP BY ALL
