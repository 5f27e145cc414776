SELECT regexp_replace(coalesce(name, 'unknown'), '[<>:"/\\|?*\x00 ]', '_', 'g') AS folder_key,
    count(DISTINCT place) AS n_exchanges, count(*) AS n_rows
FROM quotes LEFT JOIN (
    SELECT code_place_vdf AS place, min(nullif(nom_long, '')) AS name FROM exchanges GROUP BY ALL
) USING (place)
GROUP BY ALL
