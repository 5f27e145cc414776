"""Helpers for configuring Spark sessions and running independent actions concurrently."""

import locale
import os
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so the library also works with externally created sessions.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keeps streaming state, such as one row per listing, off the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 16 << 20


def get_session(
    app_name: str = "feedgauge", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. The cluster sets master and resources."""
    # The JVM inherits the locale and needs UTF-8 to handle non-ASCII file names.
    if locale.getencoding().upper() != "UTF-8":
        os.environ["LC_ALL"] = "C.UTF-8"
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it only if this call changed it."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a session size setting, such as ``10MB``, in bytes."""
    value = spark.conf.get(key).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def use_small_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the input split size for jobs that shuffle entire rows.

    Sparse rows are about 20 times larger in a task's shuffle buffer than in Parquet.
    """
    if get_setting_bytes(spark, _SPLIT_SETTING) <= _SMALL_SPLIT_BYTES:
        return nullcontext()
    return setting(spark, _SPLIT_SETTING, str(_SMALL_SPLIT_BYTES))


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently. Wait for all before raising the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
