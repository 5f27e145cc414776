WITH observed AS (
    SELECT DISTINCT ON (code_valoren, day) code_valoren, instrument_type,
        try_cast(right(folder, 10) AS DATE) AS day
    FROM master_lines WHERE code_valoren IS NOT NULL AND instrument_type IS NOT NULL AND day IS NOT NULL
    ORDER BY file_ctime DESC, file_id DESC, line_no DESC
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY code_valoren ORDER BY day)
        - row_number() OVER (PARTITION BY code_valoren, instrument_type ORDER BY day) AS island
    FROM observed
)
SELECT code_valoren, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY code_valoren ORDER BY min(day)) AS valid_to,
    instrument_type, count(*) AS n_observed
FROM islands GROUP BY code_valoren, instrument_type, island
