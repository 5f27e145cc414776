WITH active AS (
    SELECT DISTINCT exchange_code, quote_date AS day, true AS priced FROM year_quotes
), live AS (
    SELECT exchange_code, day, coalesce(priced, false) AS priced
    FROM (SELECT exchange_code, min(day) AS opened, max(day) AS closed FROM active GROUP BY ALL)
    JOIN year_weekdays ON day BETWEEN opened AND closed
    LEFT JOIN active USING (exchange_code, day)
), peers AS (
    SELECT DISTINCT a.code_place_vdf AS exchange_code, b.code_place_vdf AS peer
    FROM exchanges a JOIN exchanges b ON a.domicile = b.domicile AND a.code_place_vdf != b.code_place_vdf
), silent AS (
    SELECT s.exchange_code, s.day AS silent_date, count(p.priced) AS n_peers,
        count(*) FILTER (p.priced) AS n_peers_priced
    FROM live s
    LEFT JOIN peers ON peers.exchange_code = s.exchange_code
    LEFT JOIN live p ON p.exchange_code = peer AND p.day = s.day
    WHERE NOT s.priced
    GROUP BY ALL
)
SELECT *, CASE WHEN silent_date NOT IN (SELECT day FROM active) THEN 'global'
    WHEN n_peers = 0 THEN 'unknown' WHEN n_peers_priced = 0 THEN 'holiday' ELSE 'outage' END AS verdict
FROM silent
