"""Approximate distinct counts for any period, from one stored HyperLogLog sketch per feed and day.

For exploratory analysis only: the reports must show small changes, so they use exact counts.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period
from feedgauge.plans.quotes import priced_quotes
from feedgauge.schemas import FEED_KEYS
from feedgauge.storage.upserts import UpsertTable
from feedgauge.storage.workspace import checkpoint

# 2**13 registers: at most 8 KB per sketch, and a standard error of about 1.2 percent.
LOG2_REGISTERS = 13

_SCHEMA = "asset_class string, exchange_code bigint, quote_date date, sketch binary"
_ESTIMATE = "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_instruments"


class SketchTable:
    """A table of daily sketches. Late-arriving and duplicate quotes can be added at any time."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, _SCHEMA, ["quote_date", *FEED_KEYS], self._unite
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, quotes: DataFrame) -> None:
        """Build sketches of the priced instruments per feed and day, and upsert them."""
        sketches = (
            priced_quotes(quotes)
            .groupBy("quote_date", *FEED_KEYS)
            .agg(F.expr(f"hll_sketch_agg(instrument_id, {LOG2_REGISTERS}) AS sketch"))
        )
        self._table.upsert(uuid.uuid4().hex, checkpoint(sketches))

    @staticmethod
    def _unite(sketches: DataFrame) -> DataFrame:
        grouped_sketches = sketches.groupBy("quote_date", *FEED_KEYS)
        return grouped_sketches.agg(F.expr("hll_union_agg(sketch) AS sketch"))


def estimate_period(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate ``approx_instruments`` per feed over the given date range."""
    return (
        sketches.where(period.contains("quote_date"))
        .groupBy(*FEED_KEYS)
        .agg(F.expr(_ESTIMATE))
    )


def estimate_calendar_periods(sketches: DataFrame) -> DataFrame:
    """Estimate ``approx_instruments`` by week, month, quarter and year, per exchange and in total.

    Quarters and years are merged from the monthly sketches. Totals are merged from the
    per-exchange sketches and have a null ``exchange_code``.
    """
    weeks_and_months = (
        sketches.selectExpr("*", "explode(array('week', 'month')) AS unit")
        .groupBy(*FEED_KEYS, "unit", F.expr("trunc(quote_date, unit) AS unit_start"))
        .agg(F.expr("hll_union_agg(sketch) AS sketch"))
    )
    grains = "IF(unit = 'week', array('week'), array('month', 'quarter', 'year'))"
    return (
        weeks_and_months.selectExpr("*", f"explode({grains}) AS grain")
        .selectExpr(
            "asset_class",
            "grain",
            "trunc(unit_start, grain) AS period_start",
            "explode(array(exchange_code, NULL)) AS exchange_code",
            "sketch",
        )
        .groupBy("asset_class", "grain", "period_start", "exchange_code")
        .agg(F.expr(_ESTIMATE))
    )
