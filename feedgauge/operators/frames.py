"""DataFrame utilities for unions, partitioning and query plan tuning."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame

from feedgauge.functions.sql import identifier
from feedgauge.session import setting

# At a few hundred bytes per row, a task can comfortably sort or aggregate this many in memory.
ROWS_PER_TASK = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partitions needed to use every core and cap rows per task. Triggers a count."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        min(n_cores, get_shuffle_partitions(rows)),
        math.ceil(rows.count() / ROWS_PER_TASK),
    )


@contextmanager
def bounded_shuffles(rows: DataFrame, n_rows: int) -> Iterator[None]:
    """Temporarily size shuffles for ``n_rows``. Unlike a repartition, keeps partial aggregation."""
    n_partitions = max(get_shuffle_partitions(rows), math.ceil(n_rows / ROWS_PER_TASK))
    # AQE would otherwise coalesce the partitions again based on their compressed size.
    with (
        setting(rows.sparkSession, "spark.sql.shuffle.partitions", str(n_partitions)),
        setting(
            rows.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


def salt_sql(n_salts: int) -> str:
    """Return SQL for a salt in ``[0, n_salts)`` that spreads rows evenly, including duplicates.

    The salt depends on a row's content and partition ID but not its position, so task retries
    assign the same salt to each row.
    """
    return f"CAST(pmod(xxhash64(spark_partition_id(), *), {n_salts}) AS int)"


def range_partition_evenly(
    rows: DataFrame, order: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Sort rows into balanced range partitions of bounded size, salting to split skewed values.

    Triggers a count unless ``n_rows`` is provided.
    """
    n_tasks = (
        estimate_num_partitions(rows)
        if n_rows is None
        else math.ceil(n_rows / ROWS_PER_TASK)
    )
    n_partitions = max(get_shuffle_partitions(rows), n_tasks)
    return (
        rows.selectExpr("*", f"{salt_sql(8 * n_partitions)} AS _scatter")
        .repartitionByRange(n_partitions, *order, "_scatter")
        .drop("_scatter")
        .sortWithinPartitions(*order)
    )


def prevent_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating the expensive expressions behind ``columns``.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    reparse a line for every value tested. It does not push these filters below a generator.
    """
    other_cols = [identifier(name) for name in rows.columns if name not in columns]
    return rows.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(map(identifier, columns))})))"
    )
