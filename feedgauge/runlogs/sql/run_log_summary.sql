WITH runs AS (
    SELECT log_id, string_split(log_path, '/')[-1] AS name,
        arg_min(line, line_no) FILTER (fails) AS failure,
        date_diff('second', min(line_time), max(line_time)) AS elapsed_seconds, count(line) AS n_lines,
        list_sort(list(DISTINCT substr(line, 28)) FILTER (is_error)) AS errors,
        list(line ORDER BY line_no) AS lines
    FROM log_files LEFT JOIN log_lines USING (log_id)
    GROUP BY log_id, log_path
)
SELECT log_id, IF(failure IS NULL, 'SUCCESS', 'ERROR') AS status,
    'LOG_DEV: ' || lower(status || ' - ' || name) AS subject,
    coalesce(substr(failure, strpos(failure, 'ERROR:')), 'SUCCESS - ' || name) AS details,
    elapsed_seconds, n_lines, coalesce(array_to_string(errors, chr(10)), '') AS digest,
    coalesce(array_to_string(lines[greatest(n_lines - 19, 1):], chr(10)), '') AS tail
FROM runs
