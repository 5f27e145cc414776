-- The weekdays of the monthly report, numbered from 1.
SELECT day, row_number() OVER (ORDER BY day) AS day_no FROM year_days WHERE isodow(day) <= 5
