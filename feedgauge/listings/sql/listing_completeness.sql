WITH days AS (
    SELECT DISTINCT asset_class, exchange_code, instrument_id, quote_date,
        dense_rank() OVER (PARTITION BY asset_class, exchange_code ORDER BY quote_date) AS working_day
    FROM year_quotes WHERE isodow(quote_date) <= 5
), steps AS (
    SELECT *, lead(working_day) OVER (PARTITION BY asset_class, exchange_code, instrument_id
        ORDER BY quote_date) - working_day AS step
    FROM days
)
SELECT asset_class, exchange_code, instrument_id, min(quote_date) AS first_date,
    max(quote_date) AS last_date, count(*) AS n_priced,
    max(working_day) - min(working_day) + 1 AS n_expected, n_priced / n_expected AS completeness,
    coalesce(max(step) - 1, 0) AS longest_gap
FROM steps GROUP BY asset_class, exchange_code, instrument_id
