"""Detect scheduled runs that never started and so do not appear in failure counts."""

from pyspark.sql import DataFrame

from feedgauge.functions.dates import Period
from feedgauge.functions.log_lines import log_name, parse_run_start
from feedgauge.functions.sql import exprs, literal

# The part of a log name after the start timestamp, as in 20240604-060000-paris-jobs__daily.log.
_JOB_NAME_SQL = "site || '-jobs__' || script || '.log'"
_TIMESTAMP_PREFIX_LENGTH = len("yyyyMMdd-HHmmss-")


def expand_schedules(schedules: DataFrame, period: Period) -> DataFrame:
    """Expand each schedule to one row per ``due_at`` in the period. Null conditions are ignored."""
    start_date = f"greatest(valid_from, {literal(period.start)})"
    end_date = f"least(valid_to, {literal(period.end)})"
    return (
        schedules.where(f"{start_date} <= {end_date}")
        .selectExpr("*", f"explode(sequence({start_date}, {end_date})) AS day")
        .where("contains(weekmask, dayname(day)) IS NOT FALSE")
        .where("(month_day = dayofmonth(day)) IS NOT FALSE")
        .selectExpr(
            "* EXCEPT (day)",
            "CAST(day AS timestamp_ntz) + make_dt_interval(0, 0, due_minute) AS due_at",
        )
    )


def find_missed_runs(
    schedules: DataFrame, logs: DataFrame, period: Period
) -> DataFrame:
    """Find due times with no job start within the grace period, plus the previous and next starts.

    Starts and due times are sorted together per job and day, and cross-day lookups use one row per
    day. This avoids skew by spreading a job in a restart loop across many tasks.
    """
    file_name = log_name("log_path")
    job_expr = f"substr({file_name}, {_TIMESTAMP_PREFIX_LENGTH + 1}) AS job"
    run_starts = (
        logs.selectExpr(job_expr, f"{parse_run_start(file_name)} AS start")
        .distinct()
        .dropna()
    )
    scheduled_runs = expand_schedules(schedules, period).selectExpr(
        f"{_JOB_NAME_SQL} AS job",
        "struct(schedule_id, site, script, due_at, grace_minutes) AS due",
    )
    events = run_starts.unionByName(
        scheduled_runs, allowMissingColumns=True
    ).selectExpr(
        "*",
        "coalesce(start, due.due_at) AS at",
        "date(coalesce(start, due.due_at)) AS day",
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cross_day_starts = (
        events.groupBy("job", "day")
        .agg(*exprs("min(start) AS first", "max(start) AS last"))
        .selectExpr(
            "job",
            "day",
            f"max(last) OVER (PARTITION BY job ORDER BY day {preceding_frame}) AS earlier",
            f"min(first) OVER (PARTITION BY job ORDER BY day DESC {preceding_frame}) AS later",
        )
    )
    # A start exactly at the due time falls in both windows and satisfies the schedule.
    with_same_day_starts = events.selectExpr(
        "*",
        "max(start) OVER (PARTITION BY job, day ORDER BY at) AS before",
        "min(start) OVER (PARTITION BY job, day ORDER BY at DESC) AS after",
    )
    grace_period = "make_dt_interval(0, 0, grace_minutes)"
    started_on_time = f"previous_run_at >= due_at - {grace_period} OR next_run_at <= due_at + {grace_period}"
    return (
        with_same_day_starts.where("due IS NOT NULL")
        .join(cross_day_starts, ["job", "day"])
        .selectExpr(
            "due.*",
            "coalesce(before, earlier) AS previous_run_at",
            "coalesce(after, later) AS next_run_at",
        )
        .where(f"({started_on_time}) IS NOT TRUE")
        .drop("grace_minutes")
    )
