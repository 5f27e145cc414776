-- Where the last instruments of each closed exchange were first priced soon afterwards.
WITH closed AS (
    SELECT exchange_code, max(quote_date) AS closed_on FROM year_quotes
    GROUP BY ALL HAVING closed_on < DATE '2024-05-20'
), leavers AS (
    SELECT exchange_code AS from_exchange, closed_on, instrument_id,
        count(*) OVER (PARTITION BY exchange_code) AS n_leavers
    FROM year_quotes JOIN closed USING (exchange_code)
    WHERE quote_date >= closed_on - 30
    GROUP BY exchange_code, closed_on, instrument_id
), openings AS (
    SELECT exchange_code AS to_exchange, instrument_id, min(quote_date) AS opened_on
    FROM year_quotes GROUP BY ALL
)
SELECT from_exchange, to_exchange, closed_on, n_leavers, count(*) AS n_moved
FROM leavers JOIN openings USING (instrument_id)
WHERE opened_on - closed_on BETWEEN 1 AND 30
GROUP BY ALL
