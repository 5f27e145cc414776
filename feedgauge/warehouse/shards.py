"""Quotes stored as Parquet shards, partitioned by asset class, continent and year."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from feedgauge.functions.sql import exprs
from feedgauge.schemas import ASSET_CLASSES, CONTINENTS, SHARD_KEYS
from feedgauge.session import use_small_splits
from feedgauge.sources.local import create_local_dataframe
from feedgauge.storage.tables import Partitioning, replace_partitions

# Sort by date so that data skipping limits the daily report to a few days of a yearly shard.
SHARD_PARTITIONING = Partitioning(SHARD_KEYS, sort_by=["date_cotation"])


def write_shards(quotes: DataFrame, store_dir: str) -> None:
    """Write ``quotes`` to a ``FolderStore``, overwriting only the shards it has rows for."""
    with use_small_splits(quotes.sparkSession):
        replace_partitions(quotes, f"{store_dir}/quotes", SHARD_PARTITIONING)


def build_shard_inventory(quotes: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the total, undated and misplaced row counts and the date range of each shard.

    Shards that reports on ``years`` expect are included even if they have no rows.
    """
    expected_shards = create_local_dataframe(
        quotes.sparkSession,
        product(ASSET_CLASSES, CONTINENTS, years, [True]),
        "asset_class string, continent string, shard_year int, expected boolean",
    )
    shard_stats = quotes.groupBy(*SHARD_KEYS).agg(
        *exprs(
            "count(*) AS n_rows",
            "count_if(date_cotation IS NULL) AS n_undated",
            "count_if(year(date_cotation) != shard_year) AS n_misfiled",
            "min(date_cotation) AS first_date",
            "max(date_cotation) AS last_date",
        )
    )
    defaults = {"expected": False, "n_rows": 0, "n_undated": 0, "n_misfiled": 0}
    return expected_shards.join(shard_stats, list(SHARD_KEYS), "full").fillna(defaults)


def merge_continents(quotes: DataFrame) -> DataFrame:
    """Drop the continent column and deduplicate the rows of each asset class and year."""
    return quotes.drop("continent").distinct()
