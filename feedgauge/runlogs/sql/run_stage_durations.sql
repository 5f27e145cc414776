WITH marks AS (
    SELECT log_id, line_no, line_time, unnest(
        regexp_extract(line, '(?s)^.{17} - __main__ -INFO - stage (start|end): (.+)', ['edge', 'stage']))
    FROM log_lines WHERE line_time IS NOT NULL
), starts AS (
    SELECT log_id, stage, count(*) AS n_starts, arg_min(line_time, line_no) AS started_at,
        min(line_no) AS start_line
    FROM marks WHERE edge = 'start' GROUP BY ALL
)
SELECT s.log_id, s.stage, n_starts, started_at, arg_min(line_time, line_no) AS ended_at,
    date_diff('second', started_at, ended_at) AS seconds
FROM starts s
LEFT JOIN marks m ON m.log_id = s.log_id AND m.stage = s.stage AND edge = 'end' AND line_no > start_line
GROUP BY s.log_id, s.stage, n_starts, started_at
