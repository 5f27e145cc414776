WITH positions AS (
    SELECT file_id, unnest([1, 2, 3, 4, 5, 6]) AS column_no,
        unnest(['int', 'int', 'text', 'float', 'bool', 'timestamp']) AS expected_type
    FROM parsed_files WHERE is_master AND len(names) >= 6
), tested AS (
    SELECT file_id, column_no, expected_type, line_no, texts[column_no] AS text,
        [ints[1]::TEXT, ints[2]::TEXT, texts[3], floats[4]::TEXT, bools[5]::TEXT, times[6]::TEXT][column_no]
            AS fitted,
        text IS NOT NULL AND fitted IS NULL AS is_misfit
    FROM positions LEFT JOIN (SELECT * FROM parsed_lines WHERE well_formed) USING (file_id)
)
SELECT file_id, column_no, expected_type, count(line_no) - count(text) AS n_missing,
    count(fitted) AS n_fitting, count(*) FILTER (is_misfit) AS n_misfits,
    min(line_no) FILTER (is_misfit) AS first_misfit_line,
    arg_min(text, line_no) FILTER (is_misfit) AS first_misfit
FROM tested GROUP BY file_id, column_no, expected_type
