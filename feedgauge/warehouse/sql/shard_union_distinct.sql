SELECT DISTINCT * EXCLUDE (continent) FROM quotes
