-- The least squared error is where the two parts' sum * sum / count add up to the most.
WITH splits AS (
    SELECT *, count(*) OVER earlier AS n1, sum(n_instruments) OVER earlier AS s1,
        count(*) OVER feed - n1 AS n2, sum(n_instruments) OVER feed - s1 AS s2,
        min(n_instruments) OVER feed < max(n_instruments) OVER feed AS varies
    FROM feed_series
    WINDOW feed AS (PARTITION BY asset_class, exchange_code),
        earlier AS (PARTITION BY asset_class, exchange_code ORDER BY day_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT asset_class, exchange_code, quote_date AS shift_date, s1 / n1 AS mean_before,
    s2 / n2 AS mean_after
FROM splits WHERE varies AND n1 >= 10 AND n2 >= 10
QUALIFY row_number() OVER (PARTITION BY asset_class, exchange_code
    ORDER BY (s1 * s1 * n2 + s2 * s2 * n1) * 1000000000 // (n1 * n2) DESC, day_no) = 1
