"""Audit queries over all quotes in the Parquet store at ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.audits import loading, prices, rejections
from feedgauge.sources.stores import read_table, read_tables
from feedgauge.storage.workspace import new_scratch_path


def quote_rejection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes by the first report rule they fail, if any, and quarantine the rejected rows."""
    quotes, *lookups = read_tables(
        spark, data_dir, "quotes", "instruments", "exchanges", "countries"
    )
    tagged_quotes = rejections.with_outcome(quotes, *lookups)
    dropped_quotes = rejections.quarantine_dropped(
        tagged_quotes, new_scratch_path(spark, "rejections")
    )
    return rejections.build_rejection_funnel(quotes, dropped_quotes)


def unmatched_quote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys with missing, incomplete or ambiguous lookups, and count affected quotes."""
    tables = read_tables(spark, data_dir, "quotes", "instruments", "exchanges")
    return rejections.find_unmatched_keys(*tables)


def price_field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fill rates per feed to detect fields that a supplier stopped populating."""
    return prices.compute_fill_rates(read_table(spark, data_dir, "quotes"))


def price_rule_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage each feed would lose if one price rule group were removed."""
    return prices.compute_rule_attribution(read_table(spark, data_dir, "quotes"))


def suspect_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize non-positive, NaN and crossed prices, which pass the reports' null checks."""
    return prices.summarize_price_anomalies(read_table(spark, data_dir, "quotes"))


def duplicate_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate quotes, including exact, conflicting and cross-shard duplicates."""
    return loading.find_duplicates(read_table(spark, data_dir, "quotes"))


def late_quote_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's load lag, which indicates how complete its latest counts are."""
    return loading.compute_load_lags(read_table(spark, data_dir, "quotes"))


def misrouted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes stored in the wrong continent's shard, which single-continent reads miss."""
    return loading.find_misrouted_quotes(read_table(spark, data_dir, "quotes"))
