"""Listing-level analyses of the Parquet store in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import REPORT_DATE
from feedgauge.functions.dates import daily_window, monthly_window
from feedgauge.listings import absences, histories, master, panel
from feedgauge.sources.stores import read_table, read_tables
from feedgauge.storage.tables import replace_table
from feedgauge.storage.workspace import new_scratch_path


def missing_instruments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find the regularly priced listings behind each drop in the daily report, with the reason."""
    return absences.find_missed_days(
        read_table(spark, data_dir, "quotes"), daily_window(as_of)
    )


def stale_listings(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find listings last priced before the daily report window, with their remaining coverage."""
    return absences.find_stale_listings(
        read_table(spark, data_dir, "quotes"), daily_window(as_of)
    )


def monthly_instrument_churn(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count kept, new, returned and lost instruments per feed and month."""
    return absences.compute_monthly_churn(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def listing_completeness(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each listing's price completeness over the year, excluding feed outage days."""
    return histories.compute_completeness(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def approx_quote_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feed quantiles of the days between a listing's prices, for staleness alerts."""
    return histories.compute_gap_quantiles(read_table(spark, data_dir, "quotes"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that count as covered but repeat a close on five or more successive dates."""
    return histories.find_constant_price_runs(read_table(spark, data_dir, "quotes"))


def master_coverage_by_type(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the share of each instrument type priced in the year, with counts by asset class."""
    quotes, instruments = read_tables(spark, data_dir, "quotes", "instruments")
    return master.compute_coverage_by_type(quotes, instruments, monthly_window(as_of))


def weekday_price_panel(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write each listing's close for every weekday of a year, forward-filled for up to 15 days."""
    prices = panel.build_price_panel(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )
    return replace_table(prices, new_scratch_path(spark, "panel"), "weekday_prices")
