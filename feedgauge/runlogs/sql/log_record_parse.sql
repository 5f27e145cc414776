WITH parsed AS (
    SELECT *, regexp_extract(line, '(?s)^.{17} - ([^ ]+) -([A-Z]+) - (.*)', ['logger', 'level', 'text'])
            AS parts,
        line_time IS NOT NULL AND parts['level'] != '' AS is_head
    FROM log_lines
), numbered AS (
    SELECT *, count(*) FILTER (is_head) OVER (PARTITION BY log_id ORDER BY line_no) AS record_no FROM parsed
)
SELECT log_id, min(line_no) AS line_no, max(line_time) FILTER (is_head) AS logged_at,
    max(parts.logger) FILTER (is_head) AS logger, max(parts.level) FILTER (is_head) AS level,
    string_agg(IF(is_head, parts.text, line), chr(10) ORDER BY line_no) AS message, count(*) AS n_lines
FROM numbered GROUP BY log_id, record_no
