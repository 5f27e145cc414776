-- The daily report with one column per weekday.
PIVOT (SELECT * REPLACE (strftime(quote_date, 'd%Y_%m_%d') AS quote_date) FROM daily_report)
ON quote_date IN ('d2024_05_20', 'd2024_05_21', 'd2024_05_22', 'd2024_05_23', 'd2024_05_24',
    'd2024_05_27', 'd2024_05_28', 'd2024_05_29', 'd2024_05_30', 'd2024_05_31', 'd2024_06_03',
    'd2024_06_04')
USING max(n_instruments)
