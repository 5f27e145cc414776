SELECT file_id,
    CASE WHEN names IS NULL THEN 'unreadable' WHEN has_master_layout THEN 'ok'
        WHEN list_has_all(names, ['code_valoren', 'instrument_type', 'libelle', 'nominal', 'actif',
            'date_maj']) THEN 'wrong_order'
        ELSE 'missing_columns' END AS verdict,
    coalesce(len(names), 0)::INT AS n_columns,
    (SELECT count(*) FROM parsed_lines l WHERE l.file_id = f.file_id) AS n_lines,
    (SELECT count(*) FROM parsed_lines l WHERE l.file_id = f.file_id AND NOT well_formed) AS n_malformed
FROM parsed_files f WHERE is_master
