"""Run log queries on the Parquet store in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import REPORT_DATE
from feedgauge.functions.dates import monthly_window
from feedgauge.runlogs import (
    jobs,
    records,
    reliability,
    schedules,
    summaries,
    templates,
)
from feedgauge.sources.stores import read_table, read_tables
from feedgauge.storage.workspace import new_scratch_path


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of each run: status, first error, duration, error digest and log tail."""
    logs, lines = read_tables(spark, data_dir, "log_files", "run_logs")
    return jobs.write_summaries(logs, lines, new_scratch_path(spark, "logs"))


def log_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs as a table of records, merging each traceback into its record's message."""
    lines = read_table(spark, data_dir, "run_logs")
    return jobs.write_records(lines, new_scratch_path(spark, "logs")).drop("log_day")


def run_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stage durations for each run, with nulls for stages that never finished."""
    return records.compute_stage_durations(read_table(spark, data_dir, "run_logs"))


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures, durations and successful runs with errors per script and month."""
    return reliability.compute_monthly_reliability(
        *read_tables(spark, data_dir, "log_files", "run_logs")
    )


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scheduled job's streaks of failed runs and when it recovered."""
    return reliability.find_failure_streaks(
        *read_tables(spark, data_dir, "log_files", "run_logs")
    )


def recurring_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by message signature and rank them by the number of runs affected."""
    return summaries.rank_error_signatures(read_table(spark, data_dir, "run_logs"))


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log message templates and score each run by its deviation from them."""
    logs, lines = read_tables(spark, data_dir, "log_files", "run_logs")
    return templates.flag_anomalous_runs(
        logs, lines, output_dir=new_scratch_path(spark, "logs")
    )


def missed_runs(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find the past year's scheduled runs that have no log, with the previous and next starts."""
    job_schedules, logs = read_tables(
        spark, data_dir, "job_schedules", "scheduled_logs"
    )
    return schedules.find_missed_runs(job_schedules, logs, monthly_window(as_of))
