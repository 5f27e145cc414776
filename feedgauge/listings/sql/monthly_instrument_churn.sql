WITH listings AS (
    SELECT asset_class, exchange_code, list(DISTINCT month) AS months
    FROM year_quotes GROUP BY asset_class, exchange_code, instrument_id
), compared AS (
    SELECT *, list_contains(months, month) AS is_in, list_min(months) < month AS known,
        list_contains(months, (month - INTERVAL 1 MONTH)::DATE) AS was_in
    FROM (
        SELECT *, unnest(generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE
            AS month
        FROM listings
    )
)
SELECT asset_class, exchange_code, month, count(*) FILTER (is_in AND was_in) AS n_kept,
    count(*) FILTER (NOT known) AS n_new, count(*) FILTER (known AND NOT was_in) AS n_returned,
    count(*) FILTER (NOT is_in) AS n_lost
FROM compared WHERE is_in OR was_in
GROUP BY ALL
