WITH runs AS (
    SELECT string_split(log_path, '/')[-1] AS name, count(line) AS n_lines, bool_or(fails) AS failed,
        bool_or(is_error) AS has_errors, date_diff('second', min(line_time), max(line_time)) AS duration
    FROM log_files LEFT JOIN log_lines USING (log_id)
    GROUP BY log_id, log_path
)
SELECT regexp_extract(name, '(?s).*__(.*)\.log$', 1) AS script, name[1:6] AS month, count(*) AS n_runs,
    count(*) FILTER (failed) AS n_failed, count(*) FILTER (has_errors AND NOT failed) AS n_hidden,
    count(*) FILTER (n_lines = 0) AS n_empty, median(duration) AS median_seconds,
    max(duration) AS max_seconds
FROM runs WHERE regexp_full_match(name, '(?s)\d{8}-\d{6}-.*__.*\.log')
GROUP BY ALL
