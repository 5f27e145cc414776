SELECT asset_class, place AS exchange_code, count(*) AS n_keys, count(*) FILTER (n > 1) AS n_repeated,
    sum(n - 1)::BIGINT AS n_surplus_rows, count(*) FILTER (n_versions > 1) AS n_conflicting,
    count(*) FILTER (n_shards > 1) AS n_cross_shard
FROM (
    SELECT asset_class, place, identifiant, date_cotation, count(*) AS n,
        count(DISTINCT prices) AS n_versions, count(DISTINCT (continent, shard_year)) AS n_shards
    FROM (SELECT *, list_value(*COLUMNS('^(cours|best|valeur|provider)_|_nav$')) AS prices FROM quotes)
    WHERE place IS NOT NULL AND identifiant IS NOT NULL AND date_cotation IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
