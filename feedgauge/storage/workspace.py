"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from feedgauge.session import setting
from feedgauge.storage.filesystem import FileSystem, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to the shared folder and returns one backed by the written files.
Saver = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="feedgauge-")
    folder = folder.rstrip("/")
    if f"{urlsplit(folder).path}/" not in f"{checkpoint_dir}/":
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/feedgauge/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise an aggregated result and truncate its lineage so later steps can reuse it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint`` for large DataFrames, using Parquet for compression and column pruning."""
    return _materialise(rows, new_scratch_path(rows.sparkSession, "stash"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Saver]:
    """Yield a function like ``stash`` whose files are deleted on exit.

    Intended for jobs with several large intermediate results. Each step's shuffle files are
    removed as soon as it is saved, without waiting for garbage collection.
    """
    parent = f"{get_shared_folder(spark)}/feedgauge"
    with FileSystem(spark, parent).staging(parent) as staging_dir:

        def save(rows: DataFrame) -> DataFrame:
            with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
                return _materialise(rows, f"{staging_dir}/{uuid.uuid4().hex}")

        yield save


def _materialise(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
