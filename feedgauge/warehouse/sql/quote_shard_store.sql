WITH wanted AS (
    SELECT *, unnest([2023, 2024]) AS shard_year, true AS is_wanted
    FROM (
        SELECT *, unnest(['europe', 'asie', 'amerique', 'afrique']) AS continent
        FROM (SELECT unnest(['actions', 'indices', 'fonds']) AS asset_class)
    )
)
SELECT asset_class, continent, shard_year, coalesce(is_wanted, false) AS expected,
    count(is_quote) AS n_rows, count(is_quote) - count(date_cotation) AS n_undated,
    count(*) FILTER (year(date_cotation) != shard_year) AS n_misfiled,
    min(date_cotation) AS first_date, max(date_cotation) AS last_date
FROM (SELECT *, true AS is_quote FROM quotes) FULL JOIN wanted USING (asset_class, continent, shard_year)
GROUP BY ALL
