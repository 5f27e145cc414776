SELECT call_no, asset_class, call_no = 2 AS from_cache, count(*) AS n_rows,
    count(DISTINCT identifiant) AS n_instruments, count(cours_cloture_trade) AS n_closes,
    max(date_cotation) AS last_date
FROM (SELECT *, unnest([1, 2, 3]) AS call_no FROM quotes)
WHERE call_no = 3 OR date_loading <= DATE '2024-05-31'
GROUP BY ALL
