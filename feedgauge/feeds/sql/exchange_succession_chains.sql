WITH RECURSIVE successors AS (
    SELECT from_exchange, first(to_exchange ORDER BY n_moved DESC, to_exchange) AS heir
    FROM exchange_moves GROUP BY from_exchange HAVING 2 * max(n_moved) >= max(n_leavers)
), walks AS (
    SELECT from_exchange AS exchange_code, heir AS successor, heir AS final_exchange, 1 AS n_hops
    FROM successors
    UNION ALL
    SELECT exchange_code, successor, heir, n_hops + 1
    FROM walks JOIN successors ON from_exchange = final_exchange
)
SELECT * FROM walks QUALIFY n_hops = max(n_hops) OVER (PARTITION BY exchange_code)
