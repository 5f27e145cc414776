"""Data quality checks on each listing's price history: gaps and constant prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period, is_weekday
from feedgauge.functions.sql import exprs, partition_by
from feedgauge.operators.day_sets import (
    pack_days,
    count_skipped_days,
    unpack_with_next_date,
)
from feedgauge.operators.frames import estimate_num_partitions
from feedgauge.operators.histograms import build_cumulative_histogram, quantile_sql
from feedgauge.plans.quotes import select_keyed_quotes, priced_quotes
from feedgauge.schemas import FEED_KEYS, LISTING_KEYS
from feedgauge.storage.workspace import checkpoint


def compute_completeness(quotes: DataFrame, period: Period) -> DataFrame:
    """Compare each listing's priced weekdays with its feed's active days over the same range."""
    weekday_quotes = priced_quotes(quotes, period).where(is_weekday("quote_date"))
    day_sets = checkpoint(pack_days(weekday_quotes, LISTING_KEYS))
    return (
        count_skipped_days(day_sets, LISTING_KEYS, group=FEED_KEYS)
        .groupBy(*LISTING_KEYS)
        .agg(
            *exprs(
                "min(quote_date) AS first_date",
                "max(quote_date) AS last_date",
                "count(*) AS n_priced",
                "count(*) + sum(n_skipped) AS n_expected",
                "count(*) / (count(*) + sum(n_skipped)) AS completeness",
                "max(n_skipped) AS longest_gap",
            )
        )
    )


def compute_gap_quantiles(
    quotes: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute per-feed quantiles of the calendar days between a listing's successive prices.

    Gaps are whole days, so an exact histogram is as small as a quantile sketch would be.
    """
    days = unpack_with_next_date(
        pack_days(priced_quotes(quotes), LISTING_KEYS), LISTING_KEYS
    )
    gaps = days.selectExpr(*FEED_KEYS, "datediff(next_date, quote_date) AS gap")
    quantiles = [
        f"{quantile_sql('gap', percentile)} AS gap_p{percentile}"
        for percentile in percentiles
    ]
    histogram = build_cumulative_histogram(gaps, FEED_KEYS, "gap")
    return histogram.groupBy(*FEED_KEYS).agg(*exprs("sum(n) AS n_gaps", *quantiles))


def find_constant_price_runs(quotes: DataFrame, min_run_length: int = 5) -> DataFrame:
    """Find runs of successive quote dates on which a listing's closing price was identical."""
    # Few quotes share a listing and date, so map-side aggregation would only waste memory.
    num_partitions = estimate_num_partitions(quotes)
    closes = (
        select_keyed_quotes(quotes)
        .where("cours_cloture_trade IS NOT NULL AND NOT isnan(cours_cloture_trade)")
        .repartition(num_partitions, *LISTING_KEYS, "quote_date")
        .groupBy(*LISTING_KEYS, "quote_date")
        .agg(F.expr("max(cours_cloture_trade) AS close"))
        .repartition(num_partitions, *LISTING_KEYS)
    )
    # With one row per listing and date, window partitions are bounded by the number of dates.
    by_date = f"OVER ({partition_by(LISTING_KEYS)} ORDER BY quote_date)"
    return (
        closes.selectExpr("*", f"close != lag(close) {by_date} AS moved")
        .selectExpr("*", f"count_if(moved) {by_date} AS run_no")
        .groupBy(*LISTING_KEYS, "run_no")
        .agg(
            *exprs(
                "min(quote_date) AS first_date",
                "max(quote_date) AS last_date",
                "count(*) AS n_dates",
                "max(close) AS close_price",
            )
        )
        .where(f"n_dates >= {min_run_length}")
        .drop("run_no")
    )
