WITH due AS (
    SELECT asset_class, exchange_code, instrument_id, today.day AS quote_date
    FROM priced_quotes
    JOIN year_weekdays earlier ON earlier.day = quote_date
    JOIN year_weekdays today ON earlier.day_no BETWEEN today.day_no - 5 AND today.day_no - 1
    WHERE today.day >= DATE '2024-05-20'
    GROUP BY ALL HAVING count(DISTINCT earlier.day) = 5
)
SELECT *, CASE
    WHEN EXISTS (SELECT 1 FROM quotes q WHERE q.asset_class = due.asset_class AND place = due.exchange_code
        AND identifiant = due.instrument_id AND date_cotation = due.quote_date) THEN 'unpriced'
    WHEN EXISTS (SELECT 1 FROM priced_quotes q WHERE q.asset_class = due.asset_class
        AND place = due.exchange_code AND date_cotation = due.quote_date) THEN 'absent'
    ELSE 'feed_silent' END AS reason
FROM due ANTI JOIN priced_quotes USING (asset_class, exchange_code, instrument_id, quote_date)
