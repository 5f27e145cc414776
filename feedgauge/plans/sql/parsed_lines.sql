-- Each non-empty line with its file, and its values as text and as each type that they fit.
WITH texts AS (
    SELECT f.*, line_no, coalesce(len(fields) = len(names), false) AS well_formed,
        [IF(v IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null')
            OR regexp_full_match(v, '-?(NaN|nan|1\.#IND|1\.#QNAN)'), NULL, v) FOR v IN fields] AS texts
    FROM split_texts JOIN parsed_files f USING (file_id)
    WHERE line_no IS NOT NULL
)
SELECT *,
    [IF(regexp_full_match(v, '[+-]?\d+'), try_cast(v AS BIGINT), NULL) FOR v IN texts] AS ints,
    [IF(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(v AS DOUBLE), NULL)
        FOR v IN texts] AS floats,
    [IF(lower(v) IN ('true', 'false'), lower(v) = 'true', NULL) FOR v IN texts] AS bools,
    [IF(regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v >= '0001', try_cast(v AS DATE), NULL)
        FOR v IN texts] AS dates,
    [IF(regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND v >= '0001',
        try_strptime(v, '%Y-%m-%d %H:%M:%S'), NULL) FOR v IN texts] AS times
FROM texts
