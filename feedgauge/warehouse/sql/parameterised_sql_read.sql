SELECT binding_no, place AS exchange_code, count(*) AS n_rows, count(DISTINCT identifiant) AS n_instruments
FROM quotes JOIN (
    VALUES (1, 'actions', DATE '2024-05-20'), (2, 'fonds', DATE '2023-06-05'),
        (3, 'x'' OR ''a''=''a', DATE '2023-06-05')
) AS bindings(binding_no, asset_class, since) USING (asset_class)
WHERE date_cotation BETWEEN since AND DATE '2024-06-04'
GROUP BY ALL
