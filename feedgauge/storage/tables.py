"""Plain partitioned Parquet tables with safe overwrites and idempotent appends of named batches.

The tables remain readable by any Parquet reader. Each supports one writer at a time.
"""

import json
import posixpath
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from feedgauge.operators.frames import range_partition_evenly
from feedgauge.session import run_in_parallel
from feedgauge.storage.filesystem import BACKUP_FOLDER, FileSystem, escape_glob


@dataclass(frozen=True)
class Partitioning:
    """A table's partition layout, which limits files per partition and avoids skewed write tasks.

    Aggregates are rebalanced by size on write. Bulk data sets ``sort_by`` and is evenly
    range-partitioned and sorted, which also enables file skipping on those columns.
    Pass ``n_rows`` if the row count is known, to avoid evaluating the DataFrame just to count it.
    """

    folders: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    n_rows: int | None = None

    def writer(self, df: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            df = range_partition_evenly(df, [*self.folders, *self.sort_by], self.n_rows)
        elif self.folders:
            df = df.hint("rebalance", *self.folders)
        return df.write.partitionBy(*self.folders)


UNPARTITIONED = Partitioning()


def replace_partitions(df: DataFrame, path: str, partitioning: Partitioning) -> None:
    """Overwrite the partitions present in ``df`` and leave the others unchanged.

    All partitions are staged before the first swap, and old ones move to ``_replaced``. If a swap
    fails, no partition is left partially written, and a rerun completes the remaining swaps.
    """
    if not partitioning.folders:
        raise ValueError("Only a partitioned table has partitions to replace")
    fs = FileSystem(df.sparkSession, path)
    with fs.staging(path) as staging_path:
        partitioning.writer(df).parquet(staging_path)
        staged_partitions = map(
            "/".join, fs.descendants(staging_path, len(partitioning.folders))
        )

        def swap_partition(partition: str) -> None:
            fs.swap(f"{staging_path}/{partition}", f"{path}/{partition}")

        run_in_parallel(df.sparkSession, swap_partition, staged_partitions)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` when the block succeeds.

    A failure leaves the previous output unchanged. Raises if ``path`` holds anything but job output.
    """
    fs = FileSystem(spark, path)
    for entry in fs.children(path):
        if not (entry.name.startswith("part-") or "=" in entry.name):
            raise FileExistsError(
                f"Not replacing {path}: {entry.name} is not a job's output"
            )
    with fs.staging(posixpath.dirname(path) or ".") as staging_path:
        yield staging_path
        fs.swap(staging_path, path)


def replace_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    partitioning: Partitioning = UNPARTITIONED,
) -> DataFrame:
    """Write a derived table to ``output_dir/name``, replacing previous output, and read it back."""
    path = f"{output_dir}/{name}"
    with replacing(df.sparkSession, path) as staging_path:
        partitioning.writer(df).parquet(staging_path)
    return read_or_empty(df.sparkSession, path, df.schema)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    fs = FileSystem(spark, path)
    existing_paths = filter(fs.exists, [fs.current(path)])
    return spark.read.schema(schema).parquet(*map(escape_glob, existing_paths))


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column for use in partition pruning."""
    return [row[0] for row in df.select(column).distinct().collect()]


class AppendOnlyTables:
    """Tables under one root that are appended to together, such as loaded and quarantined rows.

    A batch is staged for all tables and committed with a single rename. Its files are then moved
    into the tables. If that is interrupted, the next append or ``recover`` moves the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitionings: Mapping[str, Partitioning] | None = None,
    ):
        self._spark = spark
        self._root = root
        self._partitionings = partitionings or {}
        self._files = FileSystem(spark, root)

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        return read_or_empty(self._spark, f"{self._root}/{table}", schema)

    def has(self, batch_id: str) -> bool:
        return self._files.exists(f"{self._root}/_appended/{batch_id}")

    def append(
        self,
        batch_id: str,
        tables: Mapping[str, DataFrame],
        superseded: Sequence[str] = (),
    ) -> None:
        """Append rows to each named table, unless ``batch_id`` has already been appended.

        The same batch removes the ``superseded`` files (relative to the root) from their tables.
        """
        self.recover()
        if not self.has(batch_id):
            self._commit(batch_id, tables, superseded)
            self._release(batch_id)

    def recover(self) -> None:
        """Complete interrupted batches. Call this before reading rows to decide what to append."""
        for pending_batch in self._files.children(f"{self._root}/_committed"):
            self._release(pending_batch.name)

    def _commit(
        self, batch_id: str, tables: Mapping[str, DataFrame], superseded: Sequence[str]
    ) -> None:
        with self._files.staging(self._root) as staging_path:

            def write_table(table: str) -> None:
                writer = self._partitionings.get(table, UNPARTITIONED).writer(
                    tables[table]
                )
                writer.parquet(f"{staging_path}/{table}")

            run_in_parallel(self._spark, write_table, tables)
            self._files.write_text(
                f"{staging_path}/_superseded", json.dumps(list(superseded))
            )
            self._files.publish(staging_path, f"{self._root}/_committed/{batch_id}")

    def _release(self, batch_id: str) -> None:
        commit_dir = f"{self._root}/_committed/{batch_id}"
        superseded = json.loads(self._files.read_text(f"{commit_dir}/_superseded"))
        backup_moves = [
            (f"{self._root}/{name}", f"{self._root}/{BACKUP_FOLDER}/{batch_id}/{name}")
            for name in superseded
            if self._files.exists(f"{self._root}/{name}")
        ]
        append_moves = [
            (file.path, f"{self._root}/{name}")
            for name, file in self._files.walk(commit_dir)
        ]
        run_in_parallel(
            self._spark,
            lambda paths: self._files.move(*paths),
            backup_moves + append_moves,
        )
        self._files.move(commit_dir, f"{self._root}/_appended/{batch_id}")
