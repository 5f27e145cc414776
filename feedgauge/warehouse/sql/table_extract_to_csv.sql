SELECT * REPLACE (nullif(libelle, '') AS libelle) FROM instruments
