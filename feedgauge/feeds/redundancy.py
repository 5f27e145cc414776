"""Measure price source redundancy across exchanges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period
from feedgauge.functions.sql import exprs
from feedgauge.operators.day_sets import pack_days
from feedgauge.operators.overlap import compute_exchange_overlaps
from feedgauge.plans.quotes import priced_quotes


def compute_exchange_overlap(quotes: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of exchanges that price a common instrument."""
    listings = priced_quotes(quotes).select("exchange_code", "instrument_id").distinct()
    overlaps = compute_exchange_overlaps(listings, "instrument_id")
    return overlaps.withColumn("jaccard", F.expr("n_shared / (n_a + n_b - n_shared)"))


def summarize_sole_sources(quotes: DataFrame, period: Period) -> DataFrame:
    """Count each exchange's instruments and those for which it is the primary or sole source.

    An instrument's primary exchange is the one that prices it on the most days. ``n_sole_days``
    counts the instrument-days that no other exchange priced.
    """
    block_window = "PARTITION BY instrument_id, block_start"
    preceding_window = f"{block_window} ORDER BY exchange_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    listings = (
        pack_days(priced_quotes(quotes, period), ["exchange_code", "instrument_id"])
        .repartition("instrument_id")
        .selectExpr(
            "*",
            f"days & coalesce(bit_or(days) OVER ({preceding_window}), 0) AS seen_again",
        )
        .selectExpr(
            "*", f"days & ~bit_or(seen_again) OVER ({block_window}) AS sole_days"
        )
        .groupBy("instrument_id", "exchange_code")
        .agg(
            *exprs(
                "sum(bit_count(days)) AS n_days",
                "sum(bit_count(sole_days)) AS n_sole_days",
            )
        )
    )
    return (
        listings.selectExpr(
            "*",
            """row_number() OVER (PARTITION BY instrument_id ORDER BY n_days DESC, exchange_code)
                AS preference""",
            "count(*) OVER (PARTITION BY instrument_id) AS n_sources",
        )
        .groupBy("exchange_code")
        .agg(
            *exprs(
                "count(*) AS n_instruments",
                "count_if(preference = 1) AS n_primary",
                "count_if(n_sources = 1) AS n_sole",
                "sum(n_sole_days) AS n_sole_days",
            )
        )
    )
