"""Detect missing prices, stale listings and monthly listing churn."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period, is_weekday, next_weekday, weekday_number
from feedgauge.functions.pricing import is_priced
from feedgauge.functions.sql import exprs, literal, partition_by
from feedgauge.operators.day_sets import merge_days, pack_days, unpack_days
from feedgauge.operators.lookup import lookup_join
from feedgauge.plans.quotes import (
    select_keyed_quotes,
    get_listing_months,
    priced_quotes,
)
from feedgauge.schemas import FEED_KEYS, LISTING_KEYS
from feedgauge.storage.workspace import checkpoint

_BY_LISTING = partition_by(LISTING_KEYS)
_CHURN_STATUSES = ("kept", "new", "returned", "lost")


def find_missed_days(quotes: DataFrame, period: Period, streak: int = 5) -> DataFrame:
    """Find weekdays on which a listing had no price after ``streak`` consecutive priced weekdays.

    The reason is ``unpriced`` if a quote arrived without a usable price, ``feed_silent`` if the
    whole feed had no prices, and otherwise ``absent``.
    """
    scan_period = Period(period.start - timedelta(weeks=streak // 5 + 1), period.end)
    weekday_quotes = select_keyed_quotes(quotes, scan_period).where(
        is_weekday("quote_date")
    )
    day_sets = checkpoint(pack_days(weekday_quotes, LISTING_KEYS, priced=is_priced()))

    window_spec = f"{_BY_LISTING} ORDER BY day_no"
    missed_days = (
        unpack_days(day_sets.repartition(*LISTING_KEYS), "priced")
        .selectExpr("*", f"{weekday_number('quote_date')} AS day_no")
        .selectExpr(
            *LISTING_KEYS,
            f"{next_weekday('quote_date')} AS quote_date",
            f"count_if(priced) OVER ({window_spec} RANGE {streak - 1} PRECEDING) AS n_priced",
            f"""IF(lead(day_no) OVER ({window_spec}) = day_no + 1,
                lead(priced) OVER ({window_spec}), NULL) AS got_price""",
        )
        .where(
            f"n_priced = {streak} AND got_price IS NOT TRUE AND {period.contains('quote_date')}"
        )
    )
    feed_days = merge_days(day_sets.withColumn("days", F.col("priced")), FEED_KEYS)
    active_days = unpack_days(feed_days).selectExpr("*", "true AS feed_working")
    return lookup_join(
        missed_days, active_days, [*FEED_KEYS, "quote_date"], "left"
    ).selectExpr(
        *LISTING_KEYS,
        "quote_date",
        """CASE WHEN got_price IS NOT NULL THEN 'unpriced' WHEN feed_working THEN 'absent'
            ELSE 'feed_silent' END AS reason""",
    )


def find_stale_listings(quotes: DataFrame, period: Period) -> DataFrame:
    """Find listings last priced before ``period``, flagging still-active feeds and instruments."""
    listings = checkpoint(
        priced_quotes(quotes)
        .where(f"quote_date <= {literal(period.end)}")
        .groupBy(*LISTING_KEYS)
        .agg(F.expr("max(quote_date) AS last_priced"))
        .selectExpr("*", f"last_priced >= {literal(period.start)} AS alive")
    )
    feeds = listings.groupBy(*FEED_KEYS).agg(F.expr("bool_or(alive) AS feed_alive"))
    stale_listings = listings.selectExpr(
        "*", "bool_or(alive) OVER (PARTITION BY instrument_id) AS priced_elsewhere"
    ).where("NOT alive")
    return lookup_join(stale_listings, feeds, FEED_KEYS).selectExpr(
        *LISTING_KEYS,
        "last_priced",
        f"datediff({literal(period.end)}, last_priced) AS days_stale",
        "feed_alive",
        "priced_elsewhere",
    )


def compute_monthly_churn(quotes: DataFrame, period: Period) -> DataFrame:
    """Count kept, new, returned and lost instruments per feed for each month after the first."""
    months = period.months()
    status_expr = """CASE WHEN previous IS NULL THEN 'new'
        WHEN previous = add_months(month, -1) THEN 'kept' ELSE 'returned' END"""
    return (
        get_listing_months(priced_quotes(quotes, period))
        .selectExpr(
            "*",
            f"lag(month) OVER ({_BY_LISTING} ORDER BY month) AS previous",
            f"lead(month) OVER ({_BY_LISTING} ORDER BY month) <=> add_months(month, 1) AS stays",
        )
        .selectExpr(
            *FEED_KEYS,
            f"""inline(array(struct(month, {status_expr} AS movement),
                IF(stays, NULL, struct(add_months(month, 1) AS month, 'lost' AS movement))))""",
        )
        .where(f"month > {literal(months[0])} AND month <= {literal(months[-1])}")
        .groupBy(*FEED_KEYS, "month")
        .agg(
            *exprs(
                *(
                    f"count_if(movement = '{name}') AS n_{name}"
                    for name in _CHURN_STATUSES
                )
            )
        )
    )
