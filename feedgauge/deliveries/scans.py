"""Read multiple delivery files into a single DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedgauge.deliveries.selection import (
    DELIVERED_AT,
    MASTER_LAYOUT,
    MASTER_PREFIX,
    SNAPSHOT_DATE,
    TIMESTAMPED_NAME_PATTERN,
    deliveries,
    list_latest_snapshot_files,
)
from feedgauge.functions.text import matches_glob
from feedgauge.sources.delimited import Layout
from feedgauge.sources.landing import Landing


def read_all_snapshots(
    landing: Landing,
    prefix: str = MASTER_PREFIX,
    layout: Layout = MASTER_LAYOUT,
    name_pattern: str = TIMESTAMPED_NAME_PATTERN,
) -> DataFrame:
    """Read the valid lines of every delivery, with their snapshot date and delivery timestamp."""
    files = landing.open(deliveries(landing, prefix, name_pattern))
    dated_files = files.tagged(
        f"{SNAPSHOT_DATE} AS snapshot_date", f"{DELIVERED_AT} AS delivered_at"
    )
    return dated_files.valid(
        layout, carry=["data_path", "snapshot_date", "delivered_at"]
    )


def read_latest_snapshots(
    landing: Landing, columns: Sequence[str], prefix: str = MASTER_PREFIX
) -> DataFrame:
    """Read ``columns`` from all files in the ``csv`` folder of each supplier's latest snapshot.

    ``is_latest_name`` is false when an older folder was modified after a newer one arrived.
    """
    files = landing.open(
        list_latest_snapshot_files(landing, prefix).where("subfolder = 'csv'")
    )
    return files.by_name(columns, carry=["data_path", "folder", "is_latest_name"])


def read_matching_files(
    landing: Landing, prefix: str, columns: Sequence[str], pattern: str = "*.csv"
) -> DataFrame:
    """Read ``columns`` from all files in ``csv`` folders whose file name matches a glob pattern.

    Files may differ in delimiter and column order. Raises ``FileNotFoundError`` if none match.
    """
    candidates = landing.under(prefix).where("subfolder = 'csv'")
    matches = candidates.where(matches_glob("file_name", pattern))
    if matches.isEmpty():
        raise FileNotFoundError(f"No file matches {prefix}*/csv/{pattern}")
    return landing.open(matches).by_name(columns)
