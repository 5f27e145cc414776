-- Every feed's count on every weekday of the year.
SELECT f.asset_class, f.exchange_code, day AS quote_date, day_no,
    (SELECT count(DISTINCT instrument_id) FROM year_quotes q
     WHERE q.asset_class = f.asset_class AND q.exchange_code = f.exchange_code
        AND q.quote_date = day) AS n_instruments
FROM (
    SELECT asset_class, exchange_code, unnest(range(1, 367)) AS day_no
    FROM (SELECT DISTINCT asset_class, exchange_code FROM year_quotes)
) f JOIN year_weekdays USING (day_no)
