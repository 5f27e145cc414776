"""Coverage counts for the daily and monthly reports.

Quotes are aggregated by exchange code before labels are joined, so the joins run on a small
result and duplicate lookup rows cannot inflate the counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period, is_weekday
from feedgauge.functions.pricing import MONTHLY_RULE
from feedgauge.functions.sql import exprs, is_in
from feedgauge.operators.day_sets import pack_days, unpack_days
from feedgauge.plans.exchanges import get_exchange_labels
from feedgauge.plans.quotes import (
    get_listing_months,
    filter_by_master_type,
    priced_quotes,
)
from feedgauge.schemas import ASSET_CLASSES, FEED_KEYS, LISTING_KEYS

# Some indices are stored in the equity shards. Only the monthly report reads them from there.
MONTHLY_SHARD_CLASSES = {
    "actions": ("actions",),
    "indices": ("indices", "actions"),
    "fonds": ("fonds",),
}


def compute_daily_counts(
    quotes: DataFrame,
    instruments: DataFrame,
    period: Period,
    classes: Sequence[str] = ASSET_CLASSES,
    **subsets: str,
) -> DataFrame:
    """Count priced instruments whose type matches their asset class, per feed and weekday.

    Each keyword argument adds a count of that name, limited to quotes that meet its SQL predicate.
    """
    eligible_quotes = priced_quotes(quotes, period).where(
        f"{is_in('asset_class', classes)} AND {is_weekday('quote_date')}"
    )
    day_sets = filter_by_master_type(
        pack_days(eligible_quotes, LISTING_KEYS, **subsets), instruments, classes
    )
    count_exprs = exprs(
        "count(*) AS n_instruments",
        *(f"count_if({name}) AS {name}" for name in subsets),
    )
    return (
        unpack_days(day_sets, *subsets)
        .groupBy(*FEED_KEYS, "quote_date")
        .agg(*count_exprs)
    )


def compute_monthly_counts(
    quotes: DataFrame, instruments: DataFrame, period: Period, asset_class: str
) -> DataFrame:
    """Count priced instruments of one asset class per exchange and month, including weekends."""
    shard_quotes = quotes.where(
        is_in("asset_class", MONTHLY_SHARD_CLASSES[asset_class])
    )
    eligible_quotes = priced_quotes(shard_quotes, period, MONTHLY_RULE)
    listing_months = get_listing_months(
        eligible_quotes.withColumn("asset_class", F.lit(asset_class))
    )
    return (
        filter_by_master_type(listing_months, instruments, [asset_class])
        .groupBy(*FEED_KEYS, "month")
        .agg(F.expr("count(*) AS n_instruments"))
    )


def join_exchange_labels(
    counts: DataFrame, exchanges: DataFrame, countries: DataFrame
) -> DataFrame:
    """Join counts to every matching ``country`` and ``exchange_name``, dropping unmatched codes."""
    return counts.join(get_exchange_labels(exchanges, countries), "exchange_code")


def join_regions(coverage: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the ``region`` of each exchange's country, dropping countries without one."""
    return coverage.join(regions.select("region", "country").distinct(), "country")
