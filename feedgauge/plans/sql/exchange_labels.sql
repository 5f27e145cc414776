-- Each exchange row that has a name and a named country, repeats included.
SELECT code_place_vdf AS exchange_code, nom_long AS exchange_name,
    libelle_code_vdf_num_pays_en AS country
FROM exchanges JOIN countries ON domicile = code_vdf_num_pays
WHERE exchange_name IS NOT NULL AND country IS NOT NULL
