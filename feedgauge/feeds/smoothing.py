"""Smooth daily coverage counts with rolling windows and median polish."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import (
    DAILY_WINDOW_DAYS,
    Period,
    daily_window,
    is_weekday,
)
from feedgauge.functions.sql import exprs, partition_by
from feedgauge.operators.day_sets import pack_days, unpack_with_next_date
from feedgauge.plans.quotes import count_instruments_by_feed, priced_quotes
from feedgauge.schemas import FEED_KEYS, LISTING_KEYS


def compute_rolling_counts(
    quotes: DataFrame, period: Period, days: int = DAILY_WINDOW_DAYS
) -> DataFrame:
    """Count distinct instruments per feed over each day of the period and the preceding ``days``.

    Each price defines an interval that ends when it leaves the window or the next price arrives.
    A listing's intervals never overlap, so a running sum of starts and ends gives the exact
    distinct count without replicating each quote into every window that contains it.
    """
    scan_period = Period(daily_window(period.start, days).start, period.end)
    intervals = (
        unpack_with_next_date(
            pack_days(priced_quotes(quotes, scan_period), LISTING_KEYS), LISTING_KEYS
        )
        .groupBy(
            *FEED_KEYS,
            *exprs(
                "unix_date(quote_date) AS starts",
                f"unix_date(least(next_date, date_add(quote_date, {days + 1}))) AS ends",
            ),
        )
        .agg(F.expr("count(*) AS n"))
    )
    deltas = (
        intervals.selectExpr(
            *FEED_KEYS, "explode(map(starts, n, ends, -n)) AS (day, change)"
        )
        .groupBy(*FEED_KEYS, "day")
        .agg(*exprs("sum(change) AS change", "bool_or(change > 0) AS quoted"))
    )
    by_feed = partition_by(FEED_KEYS)
    return (
        deltas.selectExpr(
            "*",
            f"sum(change) OVER ({by_feed} ORDER BY day) AS n_instruments",
            f"lead(day) OVER ({by_feed} ORDER BY day) AS next_change",
        )
        .where("n_instruments > 0")
        .selectExpr("*", "explode(sequence(day, next_change - 1)) AS end_day")
        .selectExpr(
            *FEED_KEYS,
            "date_from_unix_date(end_day) AS window_end",
            "n_instruments",
            f"""count_if(quoted AND end_day = day)
                OVER ({by_feed} ORDER BY end_day RANGE {days} PRECEDING) AS n_days""",
        )
        .where(period.contains("window_end"))
    )


def median_polish(quotes: DataFrame, period: Period, iterations: int = 5) -> DataFrame:
    """Estimate each feed's expected count per weekday from exchange and day effects.

    Applies Tukey's median polish to the log counts of each asset class. It runs on the aggregated
    counts, so window partitions are bounded by the number of weekdays or exchanges.
    """
    counts = count_instruments_by_feed(quotes, period).where(is_weekday("quote_date"))
    counts = counts.selectExpr("*", "ln(n_instruments) AS residual")
    for axis in ["exchange_code", "quote_date"] * iterations:
        effect = f"median(residual) OVER (PARTITION BY {axis}, asset_class)"
        counts = counts.withColumn("residual", F.expr(f"residual - {effect}"))
    return counts.selectExpr(
        "* EXCEPT (residual)",
        "n_instruments / exp(residual) AS expected",
        "exp(residual) AS ratio",
    )
