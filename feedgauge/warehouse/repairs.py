"""Move misplaced quotes to the asset class and year shards that reports read them from."""

import posixpath
import uuid
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.sql import exprs, map_column_values
from feedgauge.operators.frames import bounded_shuffles
from feedgauge.operators.lookup import lookup_join
from feedgauge.operators.sieves import with_may_match
from feedgauge.schemas import INSTRUMENT_TYPES, SHARD_KEYS
from feedgauge.session import use_small_splits
from feedgauge.sources.stores import FolderStore
from feedgauge.storage.filesystem import FileSystem
from feedgauge.storage.tables import AppendOnlyTables, get_partition_values
from feedgauge.storage.workspace import checkpoint
from feedgauge.warehouse.shards import SHARD_PARTITIONING

_MOVE_KEYS = (
    "from_class",
    "from_year",
    "to_class",
    "to_year",
    "continent",
    "exchange_code",
)


def repair_shards(store: FolderStore, instruments: DataFrame) -> DataFrame:
    """Repair a sharded store and return its row counts by source and target shard.

    The target year comes from the quote date, unless that is null or 1970-01-01. The target asset
    class comes from the instrument type, if the instrument master has exactly one. Only files
    containing a misplaced row are rewritten. An interrupted repair is completed by the next run.
    """
    path = store.path("quotes")
    if any(
        "=" not in entry.name for entry in FileSystem(store.spark, path).children(path)
    ):
        raise ValueError(f"{path} is not laid out in shards")
    root, table = posixpath.split(path)
    AppendOnlyTables(store.spark, root).recover()
    with use_small_splits(store.spark):
        return _move_misfiled(store, root, table, instruments)


def _move_misfiled(
    store: FolderStore, root: str, table: str, instruments: DataFrame
) -> DataFrame:
    quotes = _with_target_year(store.table("quotes"))
    n_quotes = quotes.count()
    with bounded_shuffles(quotes, n_quotes):
        listing_moves = _count_listing_moves(quotes, instruments)
    move_counts = checkpoint(
        listing_moves.groupBy(*_MOVE_KEYS).agg(
            *exprs(
                "sum(n_rows) AS n_rows", "count(DISTINCT identifiant) AS n_instruments"
            )
        )
    )
    if move_counts.where("to_class != from_class OR to_year != from_year").isEmpty():
        return move_counts

    # Join individual quotes only to reclassified instruments, not the full instrument master.
    reclassified = listing_moves.where("to_class IS DISTINCT FROM from_class")
    class_lookup = reclassified.selectExpr(
        "identifiant", "to_class AS own_class"
    ).distinct()
    with bounded_shuffles(quotes, n_quotes):
        files_to_repair = _find_files_to_repair(quotes, class_lookup)
    paths = [unquote(uri) for uri in get_partition_values(files_to_repair, "file")]
    (n_rows,) = files_to_repair.selectExpr("sum(n_rows)").first()

    repaired = _with_target_class(
        _with_target_year(store.as_stored("quotes", paths)), class_lookup
    )
    repaired = repaired.drop("from_class", "from_year").withColumnsRenamed(
        {"to_class": "asset_class", "to_year": "shard_year"}
    )
    superseded_files = [
        "/".join(path.split("/")[-len(SHARD_KEYS) - 2 :]) for path in paths
    ]
    tables = AppendOnlyTables(
        store.spark, root, {table: replace(SHARD_PARTITIONING, n_rows=n_rows)}
    )
    tables.append(uuid.uuid4().hex, {table: repaired}, superseded_files)
    return move_counts


def _count_listing_moves(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count quotes by listing, source shard and target shard, aggregating before the join."""
    counts = (
        quotes.withColumnRenamed("place", "exchange_code")
        .groupBy(
            "identifiant",
            "exchange_code",
            "continent",
            "from_class",
            "from_year",
            "to_year",
        )
        .agg(F.expr("count(*) AS n_rows"))
    )
    return checkpoint(
        _with_target_class(checkpoint(counts), _get_instrument_classes(instruments))
    )


def _find_files_to_repair(quotes: DataFrame, class_lookup: DataFrame) -> DataFrame:
    """Return each ``file`` containing a misplaced quote, with its total row count as ``n_rows``."""
    quotes_with_file = quotes.withColumn("file", F.input_file_name())
    # Group instruments that cannot match ``class_lookup`` under a null key to shrink the join.
    join_key = F.expr("IF(_may_match, identifiant, NULL) AS identifiant")
    is_misplaced = "own_class != from_class OR to_year != from_year"
    return checkpoint(
        with_may_match(quotes_with_file, class_lookup.select("identifiant"))
        .groupBy("file", "from_class", "from_year", "to_year", join_key)
        .agg(F.expr("count(*) AS n_rows"))
        .join(class_lookup, "identifiant", "left")
        .groupBy("file")
        .agg(*exprs("sum(n_rows) AS n_rows", f"bool_or({is_misplaced}) AS is_unsound"))
        .where("is_unsound")
    )


def _get_instrument_classes(instruments: DataFrame) -> DataFrame:
    class_by_type = {code: name for name, code in INSTRUMENT_TYPES.items()}
    return (
        instruments.groupBy(F.expr("code_valoren AS identifiant"))
        .agg(
            *exprs("min(instrument_type) AS least", "max(instrument_type) AS greatest")
        )
        .where("least = greatest")
        .selectExpr(
            "identifiant", f"{map_column_values('least', class_by_type)} AS own_class"
        )
        .dropna()
    )


def _with_target_year(quotes: DataFrame) -> DataFrame:
    return quotes.selectExpr(
        "* EXCEPT (asset_class, shard_year)",
        "asset_class AS from_class",
        "shard_year AS from_year",
        "coalesce(year(nullif(date_cotation, DATE '1970-01-01')), shard_year) AS to_year",
    )


def _with_target_class(df: DataFrame, class_lookup: DataFrame) -> DataFrame:
    return lookup_join(df, class_lookup, ["identifiant"], "left").selectExpr(
        "* EXCEPT (own_class)", "coalesce(own_class, from_class) AS to_class"
    )
