SELECT log_id, IF(bool_or(fails), 'ERROR', 'SUCCESS') AS status,
    min(line_no) FILTER (fails) AS error_line_no,
    arg_min(substr(line, strpos(line, 'ERROR:')), line_no) FILTER (fails) AS details,
    count(*) AS n_lines, arg_max(line, line_no) AS last_line
FROM log_lines GROUP BY log_id
