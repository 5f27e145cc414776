-- The priced quotes of the 365 days up to the report date.
SELECT * FROM priced_quotes WHERE quote_date BETWEEN DATE '2023-06-05' AND DATE '2024-06-04'
