"""Feed health queries for the Parquet store in ``data_dir``, over the year up to ``as_of``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import REPORT_DATE
from feedgauge.feeds import changes, redundancy, silences, smoothing, succession
from feedgauge.functions.dates import daily_window, monthly_window
from feedgauge.plans.quotes import build_feed_series, priced_quotes
from feedgauge.sources.stores import read_table, read_tables


def calendar_aligned_coverage(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each feed's instrument count per weekday, filling missing days with zero."""
    return build_feed_series(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def exchange_appearances(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the feeds that appeared, disappeared or reappeared in each month."""
    return changes.detect_presence_changes(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def feed_outage_spells(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each feed outage with its duration in weekdays and the preceding coverage."""
    return changes.find_outage_periods(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def coverage_drop_alerts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return weekdays when a feed's count fell below half its median of the prior ten weekdays."""
    return changes.detect_coverage_drops(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def coverage_level_shifts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the date of each feed's main level shift, with mean coverage before and after."""
    return changes.detect_level_shifts(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def rolling_coverage(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count distinct instruments over a rolling report window to smooth out thin trading."""
    return smoothing.compute_rolling_counts(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def coverage_median_polish(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each daily count with a robust expected value based on exchange and day effects."""
    return smoothing.median_polish(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def holiday_or_outage(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Classify an exchange's missing days as holidays or outages using same-country exchanges."""
    quotes, exchanges = read_tables(spark, data_dir, "quotes", "exchanges")
    return silences.classify_silent_days(
        priced_quotes(quotes, monthly_window(as_of)), exchanges
    )


def co_outage_groups(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Group exchanges with simultaneous outages, a sign of a shared carrier or holiday calendar."""
    return silences.find_co_outage_groups(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def exchange_migrations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find where instruments migrated after their exchange dropped out of the daily report."""
    quotes = read_table(spark, data_dir, "quotes")
    return succession.find_migrations(
        quotes, monthly_window(as_of), daily_window(as_of).start
    )


def exchange_succession_chains(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Resolve each closed exchange to its final successor's code, following all migrations."""
    return succession.resolve_succession_chains(
        exchange_migrations(spark, data_dir, as_of)
    )


def cross_listing_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instruments shared by each pair of exchanges, across all dates."""
    return redundancy.compute_exchange_overlap(read_table(spark, data_dir, "quotes"))


def sole_source_exposure(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the instruments that depend on each exchange as their primary or sole price source."""
    return redundancy.summarize_sole_sources(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )
