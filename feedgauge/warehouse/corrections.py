"""Maintain the latest version of each quote as suppliers resend and correct them."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import month_start
from feedgauge.functions.sql import all_present, partition_by
from feedgauge.schemas import TABLES, to_ddl
from feedgauge.storage.tables import AppendOnlyTables
from feedgauge.storage.upserts import BulkUpsertTable

_COLUMNS = TABLES["quotes"]
# Most selective column first, because the merge sorts by this key.
_KEY = ("identifiant", "date_cotation", "place", "asset_class")
_PRIMARY_ORDER_COLUMNS = ("date_loading", "cours_cloture_trade")
# The remaining columns are tie-breakers, so deduplication does not depend on merge order.
_ORDER_COLUMNS = (
    *_PRIMARY_ORDER_COLUMNS,
    *(name for name in _COLUMNS if name not in _KEY + _PRIMARY_ORDER_COLUMNS),
)


class CurrentQuotes:
    """One row per listing and day in ``root/current_quotes``: the one loaded last.

    Each row also keeps the ``load_dates`` of all its versions. Rows without a full key go to
    ``root/unkeyed_quotes``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = BulkUpsertTable(
            spark,
            f"{root}/current_quotes",
            f"{to_ddl(_COLUMNS)}, load_dates array<date>, quote_month date",
            ["quote_month", *_KEY],
            _get_latest_versions,
        )
        self._rejects = AppendOnlyTables(spark, root)

    def read(self) -> DataFrame:
        return self._table.read()

    def quarantine(self) -> DataFrame:
        return self._rejects.read("unkeyed_quotes", to_ddl(_COLUMNS))

    def compact(self) -> None:
        """Compact all upserts into one set of files so that reads are a plain scan again."""
        self._table.compact()

    def merge(self, quotes: DataFrame) -> None:
        """Upsert quotes, writing only the affected keys. Merging the same rows again is a no-op."""
        batch_id = uuid.uuid4().hex
        self._rejects.recover()
        unkeyed = quotes.where(f"NOT {all_present(*_KEY)}").select(*_COLUMNS)
        self._rejects.append(
            batch_id, {"unkeyed_quotes": unkeyed.exceptAll(self.quarantine())}
        )
        versions = quotes.where(all_present(*_KEY)).selectExpr(
            *_COLUMNS,
            "IF(date_loading IS NULL, array(), array(date_loading)) AS load_dates",
            f"{month_start('date_cotation')} AS quote_month",
        )
        self._table.upsert(batch_id, versions)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per key, with the load dates of all its versions.

    A window needs one sort, which matches the table's write order; a group-by would need three.
    """
    sort_order = ", ".join(f"{name} DESC NULLS LAST" for name in _ORDER_COLUMNS)
    key_window = f"{partition_by(('quote_month', *_KEY))} ORDER BY {sort_order}"
    unbounded_window = (
        f"{key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        versions.selectExpr(
            "*",
            f"row_number() OVER ({key_window}) AS precedence",
            f"collect_set(load_dates) OVER ({unbounded_window}) AS all_dates",
        )
        .where("precedence = 1")
        .selectExpr(
            *_KEY,
            *_ORDER_COLUMNS,
            "sort_array(array_distinct(flatten(all_dates))) AS load_dates",
            "quote_month",
        )
    )
