-- Each file with its columns, null if it is unreadable, and what its location makes it.
SELECT f.*, h.fields AS names,
    regexp_matches(folder, '\d{4}-\d\d-\d\d$') AS in_snapshot,
    in_snapshot AND subfolder = 'csv' AND regexp_matches(file_name, '\d{4}(-\d\d){5}') AS is_delivery,
    starts_with(folder, 'raw_data_permids_') AS is_master,
    starts_with(folder, 'raw_data_cours_') AS is_quotes,
    coalesce(names[1:6] = ['code_valoren', 'instrument_type', 'libelle', 'nominal', 'actif',
        'date_maj'], false) AS has_master_layout,
    coalesce(names[1:9] = ['asset_class', 'continent', 'date_cotation', 'identifiant', 'place',
        'cours_cloture_trade', 'cours_cloture_bid', 'cours_cloture_ask', 'reference_nav'], false)
        AS has_quote_layout
FROM delivery_files f
LEFT JOIN (SELECT * FROM split_texts WHERE line_no IS NULL) h USING (file_id)
