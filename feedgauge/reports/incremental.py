"""A monthly coverage table that is updated incrementally with each load."""

import uuid
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import month_start
from feedgauge.functions.sql import exprs, is_in, literal
from feedgauge.plans.quotes import priced_quotes
from feedgauge.schemas import FEED_KEYS, LISTING_KEYS
from feedgauge.sources.local import create_local_dataframe
from feedgauge.sources.stores import FolderStore
from feedgauge.storage.tables import AppendOnlyTables, Partitioning
from feedgauge.storage.workspace import checkpoint

_FEED_SCHEMA = "asset_class string, exchange_code bigint"
_COUNTED_SCHEMA = f"{_FEED_SCHEMA}, instrument_id bigint, month date"
_GAINS_SCHEMA = f"{_FEED_SCHEMA}, n_gained bigint, quarter date, month date"
_FILES_SCHEMA = "path string"


class MonthlyCoverageTable:
    """Distinct counts of priced instruments per feed and month.

    Distinct counts are not additive, so ``root/counted`` tracks the listings already counted for
    each month. A batch appends only its new listings there and, in the same commit, the count
    deltas to ``root/coverage``. Updates are idempotent, regardless of how quotes are redelivered.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        partitioning_by_table = dict.fromkeys(
            ["counted", "coverage"], Partitioning(["month"])
        )
        self._tables = AppendOnlyTables(spark, root, partitioning_by_table)

    def read(self) -> DataFrame:
        """Return each count with ``last_changed``, the latest load quarter that increased it."""
        aggregations = exprs(
            "sum(n_gained) AS n_instruments", "max(quarter) AS last_changed"
        )
        return (
            self._tables.read("coverage", _GAINS_SCHEMA)
            .groupBy(*FEED_KEYS, "month")
            .agg(*aggregations)
        )

    def follow(self, store: FolderStore) -> None:
        """Read and merge only the quote files added to the store since the last call.

        Files are tracked by path, since every load and repair writes new file names.
        """
        self._tables.recover()
        paths = [(unquote(uri),) for uri in store.table("quotes").inputFiles()]
        processed_files = self._tables.read("files", _FILES_SCHEMA)
        new_files = (
            create_local_dataframe(self._spark, paths, _FILES_SCHEMA)
            .join(processed_files, "path", "left_anti")
            .collect()
        )
        if new_files:
            new_paths = sorted(path for (path,) in new_files)
            load_id = uuid.uuid5(uuid.NAMESPACE_URL, "\0".join(new_paths)).hex
            self.catch_up(store.files("quotes", new_paths), load_id)
            self._tables.append(
                load_id,
                {
                    "files": create_local_dataframe(
                        self._spark, new_files, _FILES_SCHEMA
                    )
                },
            )

    def catch_up(self, quotes: DataFrame, load_id: str | None = None) -> None:
        """Merge a load as one batch per load quarter, in ascending order with nulls first.

        Retrying an interrupted load with the same ``load_id`` skips its committed batches.
        """
        load_name = quote(load_id, safe="") if load_id else uuid.uuid4().hex
        monthly_listings = checkpoint(
            priced_quotes(quotes)
            .selectExpr(
                *LISTING_KEYS,
                f"{month_start('quote_date')} AS month",
                "trunc(date_loading, 'quarter') AS quarter",
            )
            .distinct()
        )
        months_by_quarter = dict(
            monthly_listings.groupBy("quarter")
            .agg(*exprs("collect_set(month)"))
            .collect()
        )
        self._tables.recover()
        for quarter in sorted(
            months_by_quarter, key=lambda quarter: quarter or date.min
        ):
            batch = monthly_listings.where(f"quarter <=> {literal(quarter)}")
            self._apply(
                f"load-{load_name}-{quarter or 'undated'}",
                batch,
                months_by_quarter[quarter],
            )

    def _apply(
        self, batch_name: str, monthly_listings: DataFrame, months: list[date]
    ) -> None:
        if self._tables.has(batch_name):
            return
        counted_listings = self._tables.read("counted", _COUNTED_SCHEMA).where(
            is_in("month", months)
        )
        new_listings = monthly_listings.join(
            counted_listings, [*LISTING_KEYS, "month"], "left_anti"
        )
        count_deltas = new_listings.groupBy(*FEED_KEYS, "quarter", "month").agg(
            *exprs("count(*) AS n_gained")
        )
        self._tables.append(
            batch_name,
            {"counted": new_listings.drop("quarter"), "coverage": count_deltas},
        )
