-- The non-empty lines of the quote deliveries, and whether each is valid.
SELECT *, texts[1] AS asset_class, texts[2] AS continent, dates[3] AS date_cotation,
    ints[4] AS identifiant, ints[5] AS place, floats[6] AS cours_cloture_trade,
    floats[7] AS cours_cloture_bid, floats[8] AS cours_cloture_ask, floats[9] AS reference_nav,
    has_quote_layout AND well_formed AND list_count(texts[3:9])
        = list_count(dates[3:3]) + list_count(ints[4:5]) + list_count(floats[6:9]) AS is_valid
FROM parsed_lines
WHERE is_quotes AND is_delivery
