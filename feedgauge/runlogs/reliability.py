"""Reliability metrics for scheduled jobs."""

from pyspark.sql import DataFrame

from feedgauge.functions.log_lines import log_name, has_failure_marker, parse_run_start
from feedgauge.functions.sql import exprs, literal
from feedgauge.operators.histograms import build_cumulative_histogram, median_sql
from feedgauge.operators.sequences import with_nearest_value
from feedgauge.runlogs.summaries import compute_run_totals
from feedgauge.storage.workspace import checkpoint

_SCRIPT_NAME_PATTERN = r"(?s)\A\d{8}-\d{6}-.*__(.*)\.log\z"


def parse_log_names(logs: DataFrame) -> DataFrame:
    """Parse run metadata from log names of the form ``yyyyMMdd-HHmmss-SITE-jobs__SCRIPT.log``.

    ``job`` is everything after the timestamp. ``script`` and ``started_at`` are null if they
    cannot be parsed.
    """
    pattern = literal(_SCRIPT_NAME_PATTERN)
    return logs.selectExpr("log_id", f"{log_name('log_path')} AS name").selectExpr(
        "log_id",
        f"{parse_run_start('name')} AS started_at",
        "left(name, 6) AS month",
        "substr(name, 17) AS job",
        f"IF(regexp_like(name, {pattern}), regexp_extract(name, {pattern}, 1), NULL) AS script",
    )


def compute_monthly_reliability(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate runs, failures, hidden errors, empty logs and durations per script and month."""
    group_keys = ["script", "month"]
    runs = (
        parse_log_names(logs).where("script IS NOT NULL").select("log_id", *group_keys)
    )
    runs = checkpoint(runs.join(compute_run_totals(lines), "log_id", "left"))
    outcomes = runs.groupBy(*group_keys).agg(
        *exprs(
            "count(*) AS n_runs",
            "count_if(failed) AS n_failed",
            "count_if(has_errors AND NOT failed) AS n_hidden",
            "count_if(n_lines IS NULL) AS n_empty",
        )
    )
    durations = (
        build_cumulative_histogram(runs, group_keys, "elapsed_seconds")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                f"{median_sql('elapsed_seconds')} AS median_seconds",
                "max(elapsed_seconds) AS max_seconds",
            )
        )
    )
    return outcomes.join(durations, group_keys, "left")


def find_failure_streaks(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Find each job's consecutive failures by grouping failed runs by the next successful run."""
    failed_runs = (
        lines.where(has_failure_marker("line"))
        .selectExpr("log_id", "true AS failed")
        .distinct()
    )
    runs = (
        parse_log_names(logs)
        .where("started_at IS NOT NULL")
        .select("log_id", "job", "started_at")
    )
    runs = with_nearest_value(
        checkpoint(runs.join(failed_runs, "log_id", "left")),
        "IF(failed, NULL, struct(started_at, log_id))",
        "recovery",
        keys=["job"],
        order=["started_at", "log_id"],
        block="CAST(started_at AS date)",
        ahead=True,
    )
    return (
        runs.where("failed")
        .groupBy("job", "recovery")
        .agg(*exprs("min(struct(started_at, log_id)) AS onset", "count(*) AS n_runs"))
        .selectExpr(
            "job",
            "onset.log_id AS first_log_id",
            "onset.started_at AS started_at",
            "n_runs",
            "recovery.started_at AS recovered_at",
        )
    )
