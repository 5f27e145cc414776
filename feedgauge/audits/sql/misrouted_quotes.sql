SELECT place AS exchange_code, continent, count(*) AS n_rows, min(date_cotation) AS first_date,
    max(date_cotation) AS last_date,
    first(continent) OVER (PARTITION BY place ORDER BY count(*) DESC, continent) AS usual_continent,
    count(*) / sum(count(*)) OVER (PARTITION BY place) AS share
FROM quotes WHERE place IS NOT NULL
GROUP BY place, continent
QUALIFY continent != usual_continent
