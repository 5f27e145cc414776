SELECT regexp_replace(substr(line, 28), '[0-9]+', '#', 'g') AS signature, count(*) AS n_lines,
    count(DISTINCT log_id) AS n_logs, rank() OVER (ORDER BY count(DISTINCT log_id) DESC) AS error_rank,
    min(line) AS example
FROM log_lines WHERE is_error GROUP BY signature
