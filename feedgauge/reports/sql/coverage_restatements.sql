SELECT asset_class, exchange_code, quote_date,
    count(*) FILTER (arrived <= quote_date + 1) AS n_next_day, count(*) AS n_final,
    max(arrived) AS final_on
FROM (
    SELECT asset_class, exchange_code, quote_date, instrument_id,
        min(coalesce(date_loading, quote_date)) AS arrived
    FROM priced_quotes GROUP BY ALL
)
GROUP BY ALL HAVING n_final > n_next_day
