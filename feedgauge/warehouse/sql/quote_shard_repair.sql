WITH classes AS (
    SELECT code_valoren AS identifiant,
        CASE min(instrument_type) WHEN 2 THEN 'actions' WHEN 7 THEN 'indices' WHEN 3 THEN 'fonds' END
            AS own_class
    FROM instruments GROUP BY code_valoren HAVING count(DISTINCT instrument_type) = 1
)
SELECT asset_class AS from_class, shard_year AS from_year,
    coalesce(own_class, asset_class) AS to_class,
    IF(date_cotation != '1970-01-01', year(date_cotation), shard_year)::INT AS to_year, continent,
    place AS exchange_code, count(*) AS n_rows, count(DISTINCT identifiant) AS n_instruments
FROM quotes LEFT JOIN classes USING (identifiant)
GROUP BY ALL
