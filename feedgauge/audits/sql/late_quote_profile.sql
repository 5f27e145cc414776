SELECT asset_class, place AS exchange_code, count(*) AS n_rows, count(*) FILTER (lag < 0) AS n_early,
    count(*) FILTER (lag > 15) AS n_missed, quantile_disc(lag, 0.5) AS lag_p50,
    quantile_disc(lag, 0.95) AS lag_p95, max(lag) AS lag_max
FROM (SELECT *, (date_loading - date_cotation)::INT AS lag FROM quotes)
WHERE place IS NOT NULL AND lag IS NOT NULL
GROUP BY ALL
