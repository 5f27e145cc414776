SELECT * EXCLUDE (cleaned) REPLACE (cleaned AS libelle),
    coalesce(length(libelle) - length(cleaned), 0)::INT AS n_removed
FROM (SELECT *, regexp_replace(libelle, '[\x{00}-\x{1F}\x{7F}-\x{9F}]', '', 'g') AS cleaned FROM instruments)
