-- The priced weekday quotes of instruments that the master lists with their class's type.
SELECT * FROM priced_quotes
WHERE isodow(quote_date) <= 5 AND EXISTS (
    SELECT 1 FROM instruments WHERE code_valoren = instrument_id AND instrument_type = class_type)
