"""Streaming sources for the store's tables: watch a folder or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from feedgauge.schemas import TABLES, to_ddl
from feedgauge.sources.stores import FolderStore
from feedgauge.storage.filesystem import FileSystem, escape_glob
from feedgauge.storage.workspace import new_scratch_path

# Spark would otherwise skip a file that arrives with a modification time over a week old.
MAX_FILE_AGE = "36500d"


def watch_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder, using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
    return reader.parquet(escape_glob(folder))


def replay(store: FolderStore, table: str, n_batches: int = 3) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches, to backfill a new job.

    The table's files are streamed directly. If there are too few, the table is first copied to a
    scratch folder as smaller files.
    """
    df, folder = store.table(table), store.path(table)
    n_files = len(df.inputFiles())
    if n_files <= n_batches:
        folder = new_scratch_path(store.spark, "replay")
        rows_per_file = math.ceil(df.count() / (4 * n_batches))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        n_files = len(FileSystem(store.spark, folder).children(folder))
    return watch_folder(store.spark, folder, table, math.ceil(n_files / n_batches))
