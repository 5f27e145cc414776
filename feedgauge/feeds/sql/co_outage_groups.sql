WITH RECURSIVE kept AS (
    SELECT exchange_code, coalesce(list(quote_date) FILTER (n = 0), []) AS silent
    FROM (SELECT exchange_code, quote_date, sum(n_instruments) AS n FROM feed_series GROUP BY ALL)
    GROUP BY exchange_code HAVING 4 * len(silent) <= count(*)
), silences AS (
    SELECT exchange_code, len(silent) AS n_silent, unnest(silent) AS day FROM kept
), links AS (
    SELECT a.exchange_code AS here, b.exchange_code AS there
    FROM silences a JOIN silences b USING (day)
    GROUP BY here, there, a.n_silent, b.n_silent
    HAVING 5 * count(*) >= 2 * (a.n_silent + b.n_silent - count(*))
), reached AS (
    SELECT exchange_code, exchange_code AS other FROM kept
    UNION SELECT exchange_code, there FROM reached JOIN links ON here = other
)
SELECT exchange_code, len(silent) AS n_silent, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size
FROM kept JOIN (SELECT exchange_code, min(other) AS group_id FROM reached GROUP BY ALL) USING (exchange_code)
