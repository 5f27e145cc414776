SELECT row_number() OVER (ORDER BY country, exchange_code, exchange_name)::INT AS row_no, *
FROM (
    PIVOT (
        SELECT country, exchange_code, exchange_name, strftime(month, 'm%Y_%m') AS heading, n_instruments
        FROM monthly_report WHERE report_class = 'indices')
    ON heading IN ('m2023_06', 'm2023_07', 'm2023_08', 'm2023_09', 'm2023_10', 'm2023_11', 'm2023_12',
        'm2024_01', 'm2024_02', 'm2024_03', 'm2024_04', 'm2024_05', 'm2024_06')
    USING max(n_instruments)
)
