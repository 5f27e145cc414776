WITH instrument_sizes AS (
    SELECT {'type': typeof(any_value(COLUMNS(*))), 'length': max(length(COLUMNS(*)::TEXT))} FROM instruments
), quote_sizes AS (
    SELECT {'type': typeof(any_value(COLUMNS(*))), 'length': max(length(COLUMNS(*)::TEXT))} FROM quotes
), exchange_sizes AS (
    SELECT {'type': typeof(any_value(COLUMNS(*))), 'length': max(length(COLUMNS(*)::TEXT))} FROM exchanges
), sizes AS (
    SELECT 'instruments' AS table_name, * FROM (UNPIVOT instrument_sizes ON COLUMNS(*))
    UNION ALL SELECT 'quotes', * FROM (UNPIVOT quote_sizes ON COLUMNS(*))
    UNION ALL SELECT 'exchanges', * FROM (UNPIVOT exchange_sizes ON COLUMNS(*))
)
SELECT table_name, name AS column_name,
    IF(value.type IN ('INTEGER', 'BIGINT', 'VARCHAR'), coalesce(value.length, 0), NULL)::INT AS max_length,
    CASE WHEN value.type = 'VARCHAR' THEN 'VARCHAR(' || greatest(max_length, 1) || ')'
        WHEN max_length <= 4 THEN 'SMALLINT' WHEN max_length <= 9 THEN 'INTEGER'
        WHEN max_length > 9 THEN 'BIGINT' WHEN value.type = 'DOUBLE' THEN 'REAL'
        ELSE value.type END AS storage_type
FROM sizes WHERE value.type != 'DATE'
