WITH tested AS (
    SELECT asset_class, place, identifiant, date_cotation,
        list_value(*COLUMNS('^(cours|best|valeur|provider)_|_nav$')) AS prices,
        len([p FOR p IN prices IF p <= 0]) > 0 AS non_positive,
        len([p FOR p IN prices IF isnan(p)]) > 0 AS not_a_number,
        cours_cloture_ask - cours_cloture_bid < 0 OR best_ask - best_bid < 0 AS crossed_pair,
        cours_plus_haut_trade - cours_plus_bas_trade < 0 AS high_below_low
    FROM quotes
)
SELECT asset_class, place AS exchange_code, problem, count(*) AS n_rows,
    count(DISTINCT identifiant) AS n_instruments, max(date_cotation) AS last_date
FROM tested UNPIVOT (found FOR problem IN (non_positive, not_a_number, crossed_pair, high_below_low))
WHERE found GROUP BY ALL
