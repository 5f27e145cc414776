-- Each log line with the time that begins it and what it says about errors.
SELECT *, contains(line, 'ERROR:') AS fails, regexp_matches(line, 'ERROR|ERREUR') AS is_error,
    IF(regexp_matches(line, '^\d{8} \d\d:\d\d:\d\d') AND line >= '0001',
        try_strptime(line[1:17], '%Y%m%d %H:%M:%S'), NULL) AS line_time
FROM run_logs
