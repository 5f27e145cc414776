"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from feedgauge.functions.sql import identifier, is_in
from feedgauge.operators.frames import (
    salt_sql,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from feedgauge.session import get_setting_bytes
from feedgauge.storage.workspace import checkpoint

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Minimum share of rows for a key to count as hot, which bounds the number of salted keys.
_MIN_HOT_KEY_SHARE = 0.001

# Salts are hash-partitioned, so several per task balance the load better than one.
_SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df``; ``how`` is inner, left, left_semi or left_anti.

    The lookup table is materialised and measured first, because the planner's size estimate for a
    derived table can be far off. It is broadcast only if it fits the session's broadcast threshold.
    Otherwise both sides are shuffled, with the hot keys of ``df`` salted across all tasks.
    """
    lookup_df = checkpoint(lookup_df)
    threshold = get_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if _estimate_size_bytes(lookup_df) <= threshold:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Shuffle-join, salting the hot keys of ``df`` and replicating their lookup rows per salt."""
    n_tasks = max(get_shuffle_partitions(df), estimate_num_partitions(df))
    n_salts = _SALTS_PER_TASK * n_tasks
    key_types = dict(df.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'CAST({key} AS {key_types[key]})' for key in keys)})"
    )
    min_support = max(0.5 / n_tasks, _MIN_HOT_KEY_SHARE)
    (hot_key_hashes,) = (
        df.selectExpr(f"{key_hash} AS key").freqItems(["key"], min_support).first()
    )
    is_hot = is_in(key_hash, hot_key_hashes)

    salted_df = df.selectExpr("*", f"IF({is_hot}, {salt_sql(n_salts)}, 0) AS _salt")
    salted_lookup_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0))) AS _salt"
    )
    # Repartition explicitly: AQE coalesces by compressed size, which far understates sort memory.
    join_keys = [*keys, "_salt"]
    return (
        salted_df.repartition(n_tasks, *join_keys)
        .join(salted_lookup_df, join_keys, how)
        .drop("_salt")
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    fields = df.schema.fields
    variable_size_exprs = [
        f"coalesce(octet_length(CAST({identifier(field.name)} AS string)), 0)"
        for field in fields
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    row_size = " + ".join([f"{8 * (len(fields) + 1)}L", *variable_size_exprs])
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]
