WITH bases AS (
    SELECT 'quotes' AS base_name, count(*) AS n_rows FROM quotes
    UNION ALL SELECT 'instruments', count(*) FROM instruments
    UNION ALL SELECT 'exchanges', count(*) FROM exchanges
    UNION ALL SELECT 'countries', count(*) FROM countries
), publishes AS (
    SELECT *, unnest([1, 2]) AS publish_no, (
        SELECT coalesce(max(try_cast(
            regexp_extract(table_name, '^' || base_name || '_v(\d+)', 1) AS BIGINT)), 0)
        FROM db_tables) AS highest
    FROM bases
)
SELECT base_name, publish_no, highest + publish_no AS version,
    printf('%s_v%03d%s', base_name, highest + publish_no, IF(publish_no = 2, '_20240604', '')) AS table_name,
    n_rows
FROM publishes
