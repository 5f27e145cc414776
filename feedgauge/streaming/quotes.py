"""Streaming jobs that consume quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.dates import is_weekday
from feedgauge.functions.sql import exprs, literal, partition_by
from feedgauge.operators.day_sets import (
    count_by_day,
    merge_days,
    pack_days,
    unpack_days,
)
from feedgauge.plans.quotes import filter_by_master_type, priced_quotes
from feedgauge.schemas import FEED_KEYS, LISTING_KEYS
from feedgauge.storage.tables import AppendOnlyTables, read_or_empty, replace_table
from feedgauge.storage.upserts import UpsertTable, range_predicate_sql
from feedgauge.storage.workspace import checkpoint
from feedgauge.streaming.job import StreamJob

_FEED_SCHEMA = "asset_class string, exchange_code bigint"
_LISTING_SCHEMA = f"{_FEED_SCHEMA}, instrument_id bigint"


class DailyCoverage(StreamJob):
    """Maintains exact daily instrument counts per feed in ``root/counts``.

    Days already counted are stored as day sets (bitmasks) in a table rather than in Spark's state
    store, where they could never expire. Each batch writes only the day sets and counts it changes.
    """

    def __init__(self, spark: SparkSession, root: str, instruments: DataFrame):
        super().__init__(spark, root)
        self._instruments = instruments
        self._seen = UpsertTable(
            spark,
            f"{root}/day_sets",
            f"{_LISTING_SCHEMA}, block_start date, days bigint",
            ["block_start", *reversed(LISTING_KEYS)],
            lambda day_sets: merge_days(day_sets, LISTING_KEYS),
        )
        self._counts = UpsertTable(
            spark,
            f"{root}/counts",
            f"{_FEED_SCHEMA}, quote_date date, n_instruments bigint",
            ["quote_date", *FEED_KEYS],
            self._add_up,
        )

    def store(self, rows: DataFrame, batch_id: str) -> None:
        weekday_quotes = priced_quotes(rows).where(is_weekday("quote_date"))
        incoming = checkpoint(
            filter_by_master_type(
                pack_days(weekday_quotes, LISTING_KEYS), self._instruments
            )
        )
        existing = self._seen.nearby(incoming).withColumnRenamed("days", "known")
        new_days = checkpoint(
            incoming.join(existing, [*LISTING_KEYS, "block_start"], "left")
            .fillna({"known": 0})
            .withColumn("days", F.expr("days & ~known"))
            .where("days != 0")
        )
        # Write counts first: once the day sets are updated, a retry would find no new days.
        self._counts.upsert(batch_id, checkpoint(count_by_day(new_days, FEED_KEYS)))
        self._seen.put(
            batch_id,
            new_days.selectExpr(*LISTING_KEYS, "block_start", "days | known AS days"),
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        total = F.expr("sum(n_instruments) AS n_instruments")
        return counts.groupBy(*FEED_KEYS, "quote_date").agg(total)


class ListingRegistry(StreamJob):
    """Maintains each listing's price date range and latest close in ``root/register``.

    New listings are also appended to a log. Spark's state store holds the aggregated rows, so each
    batch writes only those that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._log = AppendOnlyTables(spark, root)
        self._register = UpsertTable(
            spark,
            f"{root}/register",
            f"{_LISTING_SCHEMA}, first_date date, last_date date, last_close double",
            ["instrument_id", *FEED_KEYS],
            self._summarise,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        observations = priced_quotes(stream).selectExpr(
            *LISTING_KEYS,
            "quote_date AS first_date",
            "quote_date AS last_date",
            "nanvl(cours_cloture_trade, NULL) AS last_close",
        )
        return self._summarise(observations)

    def store(self, rows: DataFrame, batch_id: str) -> None:
        updates = checkpoint(rows)
        self._log.recover()
        logged_listings = self.new_listings().where(
            range_predicate_sql(updates, "instrument_id")
        )
        new_listings = updates.join(logged_listings, list(LISTING_KEYS), "left_anti")
        self._log.append(
            batch_id, {"new_listings": new_listings.select(*LISTING_KEYS, "first_date")}
        )
        self._register.put(batch_id, updates)

    def read(self) -> DataFrame:
        return self._register.read()

    def new_listings(self) -> DataFrame:
        """Return one row per listing, with the earliest date known when it was logged."""
        return self._log.read("new_listings", f"{_LISTING_SCHEMA}, first_date date")

    @staticmethod
    def _summarise(observations: DataFrame) -> DataFrame:
        return (
            observations.groupBy("instrument_id", *FEED_KEYS)
            .agg(
                *exprs(
                    "min(first_date) AS first",
                    "max(struct(last_date, last_close)) AS last",
                )
            )
            .selectExpr(*LISTING_KEYS, "first AS first_date", "last.*")
        )


class FeedSessions(StreamJob):
    """Sessionises each feed's activity into ``root/sessions``, splitting on gaps over ``gap_days``.

    Spark keeps the feeds' day sets as state, a few rows per feed and year. Sessions are recomputed
    from them after each batch, so a late-arriving quote can merge two sessions.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, root: str, gap_days: int = 4):
        super().__init__(spark, root)
        self._gap_days = gap_days

    def transform(self, stream: DataFrame) -> DataFrame:
        return pack_days(priced_quotes(stream), FEED_KEYS)

    def store(self, rows: DataFrame, batch_id: str) -> None:
        active_days = unpack_days(checkpoint(rows))
        (max_date,) = active_days.selectExpr("max(quote_date)").first()
        window_sql = f"OVER ({partition_by(FEED_KEYS)} ORDER BY quote_date)"
        sessions = (
            active_days.selectExpr(
                "*", f"datediff(quote_date, lag(quote_date) {window_sql}) AS gap"
            )
            .selectExpr(
                "*", f"count_if(gap > {self._gap_days}) {window_sql} AS session_no"
            )
            .groupBy(*FEED_KEYS, "session_no")
            .agg(
                *exprs(
                    "min(quote_date) AS first_date",
                    "max(quote_date) AS last_date",
                    "count(*) AS n_dates",
                    f"datediff({literal(max_date)}, max(quote_date)) > {self._gap_days} AS stopped",
                )
            )
        )
        replace_table(sessions.drop("session_no"), self.root, "sessions")

    def read(self) -> DataFrame:
        schema = f"{_FEED_SCHEMA}, first_date date, last_date date, n_dates bigint, stopped boolean"
        return read_or_empty(self.spark, f"{self.root}/sessions", schema)
