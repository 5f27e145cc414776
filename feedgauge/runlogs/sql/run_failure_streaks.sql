WITH runs AS (
    SELECT log_id, string_split(log_path, '/')[-1] AS name, substr(name, 17) AS job,
        try_strptime(name[1:15], '%Y%m%d-%H%M%S') AS began,
        log_id IN (SELECT log_id FROM log_lines WHERE fails) AS failed
    FROM log_files WHERE regexp_matches(name, '^\d{8}-\d{6}-') AND name >= '0001' AND began IS NOT NULL
), ordered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER by_start AS n_successes,
        lead(began) OVER by_start AS next_began
    FROM runs WINDOW by_start AS (PARTITION BY job ORDER BY began, log_id)
)
SELECT job, first(log_id ORDER BY began, log_id) AS first_log_id, min(began) AS started_at,
    count(*) AS n_runs, last(next_began ORDER BY began, log_id) AS recovered_at
FROM ordered WHERE failed GROUP BY job, n_successes
