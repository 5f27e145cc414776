"""Jobs that write parsed logs to tables for downstream queries. They do not send email."""

from pyspark.sql import DataFrame

from feedgauge.runlogs.records import parse_records
from feedgauge.runlogs.summaries import summarise_runs
from feedgauge.storage.tables import Partitioning, replace_table


def write_summaries(logs: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write a summary of each run to ``output_dir/run_summaries`` and return that table."""
    return replace_table(summarise_runs(logs, lines), output_dir, "run_summaries")


def write_records(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write log records to ``output_dir/log_records``, partitioned by day, and return them."""
    records = parse_records(lines).selectExpr("*", "CAST(logged_at AS date) AS log_day")
    partitioning = Partitioning(["log_day"], sort_by=["log_id", "line_no"])
    return replace_table(records, output_dir, "log_records", partitioning)
