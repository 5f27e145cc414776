SELECT report_class AS asset_class, country, exchange_code, exchange_name,
    year(month)::INT AS year, month(month)::INT AS month, n_instruments
FROM monthly_report
