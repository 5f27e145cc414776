-- The unquoted fields of each header (null line_no) and non-empty line; null if it is broken.
WITH texts AS (
    SELECT file_id, NULL AS line_no, header AS line FROM delivery_files
    UNION ALL SELECT file_id, line_no, line FROM delivery_lines
), patterned AS (
    SELECT *, '("(?:[^"]|"")*"|[^"' || sep || '][^' || sep || ']*|)' || sep AS field
    FROM texts JOIN delivery_files USING (file_id)
    WHERE line != ''
)
SELECT file_id, line_no, CASE
    WHEN sep NOT IN (',', ';', chr(9)) THEN NULL
    WHEN NOT contains(line, '"') THEN string_split(line, sep)
    WHEN regexp_full_match(line || sep, '(?:' || field || ')+') THEN [
        IF(f[1] = '"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || sep, field, 1)]
    END AS fields
FROM patterned
