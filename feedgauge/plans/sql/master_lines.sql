-- The valid lines of the master deliveries that have the master layout.
SELECT *, ints[1] AS code_valoren, ints[2] AS instrument_type, texts[3] AS libelle,
    floats[4] AS nominal, bools[5] AS actif, times[6] AS date_maj
FROM parsed_lines
WHERE is_master AND is_delivery AND has_master_layout AND well_formed
    AND list_count(texts[1:6]) = list_count([code_valoren::TEXT, instrument_type::TEXT, libelle,
        nominal::TEXT, actif::TEXT, date_maj::TEXT])
