-- The dates of the monthly report.
SELECT DATE '2023-06-05' + n::INT AS day FROM range(366) AS days(n)
