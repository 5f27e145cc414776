"""Backfill the streaming jobs from the Parquet store in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources.stores import FolderStore, read_table
from feedgauge.storage.workspace import new_scratch_path
from feedgauge.streaming.inputs import replay
from feedgauge.streaming.quotes import DailyCoverage, FeedSessions, ListingRegistry
from feedgauge.streaming.runs import RunStatus


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts incrementally, updating past days for late-arriving quotes."""
    instruments = read_table(spark, data_dir, "instruments")
    job = DailyCoverage(spark, new_scratch_path(spark, "live-coverage"), instruments)
    return job.catch_up(replay(FolderStore(spark, data_dir), "quotes"))


def stream_listing_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry of each listing's first and last price dates and latest close."""
    job = ListingRegistry(spark, new_scratch_path(spark, "registry"))
    return job.catch_up(replay(FolderStore(spark, data_dir), "quotes"))


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each feed's activity, splitting on any gap longer than a long weekend."""
    job = FeedSessions(spark, new_scratch_path(spark, "sessions"))
    return job.catch_up(replay(FolderStore(spark, data_dir), "quotes"))


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's status, first failure and latest log line, alerting once per failed run."""
    job = RunStatus(spark, new_scratch_path(spark, "run-status"))
    return job.catch_up(replay(FolderStore(spark, data_dir), "run_logs"))
