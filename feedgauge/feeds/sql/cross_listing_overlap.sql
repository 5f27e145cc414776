WITH members AS (
    SELECT exchange_code, instrument_id, count(*) OVER (PARTITION BY exchange_code) AS n
    FROM priced_quotes GROUP BY exchange_code, instrument_id
)
SELECT a.exchange_code AS exchange_a, b.exchange_code AS exchange_b, a.n AS n_a, b.n AS n_b,
    count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.instrument_id = b.instrument_id AND a.exchange_code < b.exchange_code
GROUP BY exchange_a, exchange_b, n_a, n_b
