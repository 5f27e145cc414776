WITH days AS (
    SELECT exchange_code, instrument_id, count(*) OVER (PARTITION BY instrument_id, quote_date) = 1 AS alone
    FROM year_quotes GROUP BY exchange_code, instrument_id, quote_date
), listings AS (
    SELECT exchange_code, count(*) FILTER (alone) AS n_alone,
        count(*) OVER (PARTITION BY instrument_id) AS n_places,
        row_number() OVER (PARTITION BY instrument_id ORDER BY count(*) DESC, exchange_code) AS standing
    FROM days GROUP BY exchange_code, instrument_id
)
SELECT exchange_code, count(*) AS n_instruments, count(*) FILTER (standing = 1) AS n_primary,
    count(*) FILTER (n_places = 1) AS n_sole, sum(n_alone)::BIGINT AS n_sole_days
FROM listings GROUP BY exchange_code
