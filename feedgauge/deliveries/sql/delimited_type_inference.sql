WITH headers AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM parsed_files
)
SELECT file_id, column_no, column_name,
    CASE count(texts[column_no]) WHEN 0 THEN 'empty' WHEN count(ints[column_no]) THEN 'int'
        WHEN count(floats[column_no]) THEN 'float' WHEN count(bools[column_no]) THEN 'bool'
        ELSE 'text' END AS inferred_type,
    count(texts[column_no]) AS n_values, count(line_no) - count(texts[column_no]) AS n_missing
FROM headers LEFT JOIN (SELECT * FROM parsed_lines WHERE well_formed) USING (file_id)
GROUP BY file_id, column_no, column_name
