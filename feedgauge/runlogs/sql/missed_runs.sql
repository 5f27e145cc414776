WITH runs AS (
    SELECT DISTINCT name[17:] AS job, try_strptime(name[1:15], '%Y%m%d-%H%M%S') AS started
    FROM (SELECT string_split(log_path, '/')[-1] AS name FROM scheduled_logs)
    WHERE regexp_matches(name, '^\d{8}-\d{6}-') AND name >= '0001' AND started IS NOT NULL
), due AS (
    SELECT *, site || '-jobs__' || script || '.log' AS job, midnight + to_minutes(due_minute) AS due_at
    FROM job_schedules,
        generate_series(TIMESTAMP '2023-06-05', TIMESTAMP '2024-06-04', INTERVAL 1 DAY) AS t(midnight)
    WHERE (midnight >= valid_from AND midnight <= valid_to AND month_day = day(midnight)
        AND contains(weekmask, strftime(midnight, '%a'))) IS NOT FALSE
)
SELECT schedule_id, site, script, due_at, behind.started AS previous_run_at,
    ahead.started AS next_run_at
FROM due
ASOF LEFT JOIN runs behind ON due.job = behind.job AND due_at >= behind.started
ASOF LEFT JOIN runs ahead ON due.job = ahead.job AND due_at <= ahead.started
WHERE (behind.started >= due_at - to_minutes(grace_minutes)
    OR ahead.started <= due_at + to_minutes(grace_minutes)) IS NOT TRUE
