WITH whole_years AS (
    SELECT DATE '2023-01-01' + n::INT AS day, unnest(['month', 'quarter', 'year']) AS unit
    FROM range(731) AS days(n)
), anchors AS (
    SELECT unit, [min(day), max(day), min(day) FILTER (isodow(day) <= 5),
        max(day) FILTER (isodow(day) <= 5)] AS days
    FROM whole_years GROUP BY unit, date_trunc(unit, day)
), calendars AS (
    SELECT unnest([unit || '_start', unit || '_end', 'business_' || unit || '_start',
        'business_' || unit || '_end']) AS frequency, unnest(days) AS day FROM anchors
    UNION ALL SELECT 'day', day FROM year_days
    UNION ALL SELECT 'business_day', day FROM year_weekdays
    UNION ALL SELECT 'week', day FROM year_days WHERE isodow(day) = 7
)
SELECT frequency, day AS calendar_date, count(DISTINCT instrument_id) AS n_instruments,
    count(DISTINCT exchange_code) AS n_exchanges
FROM calendars JOIN year_days USING (day) LEFT JOIN year_quotes ON quote_date = day
GROUP BY ALL
