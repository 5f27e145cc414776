-- The quotes with a full key and a usable price.
SELECT * FROM tested_quotes WHERE keyed AND priced
