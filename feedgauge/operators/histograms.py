"""Exact quantiles and ranks of integers, computed from histograms instead of sorted rows.

Each group needs one row per distinct value regardless of its size, which suits low-cardinality
values such as days, seconds and counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.sql import partition_by
from feedgauge.operators.lookup import lookup_join


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count rows per key and value as ``n``, with cumulative ``n_up_to`` and per-key ``n_total``."""
    partition_clause = partition_by(keys)
    return (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause} ORDER BY {value_col}) AS n_up_to",
            f"sum(n) OVER ({partition_clause}) AS n_total",
        )
    )


def quantile_sql(value_col: str, percent: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile of a cumulative histogram."""
    return f"min(IF(100 * n_up_to >= {percent} * n_total, {value_col}, NULL))"


def median_sql(value_col: str) -> str:
    """Return a SQL aggregate for a histogram's median, averaging the middle two for even counts."""
    return f"({quantile_sql(value_col, 50)} + min(IF(2 * n_up_to > n_total, {value_col}, NULL))) / 2"


def with_rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, equivalent to ``rank()`` by descending ``count_col``. ``df`` is read twice.

    Only the distinct counts are sorted, and counts that sum to N have fewer than sqrt(2N)
    distinct positive values.
    """
    ranks = (
        df.groupBy(count_col)
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            count_col, f"1 + sum(n) OVER (ORDER BY {count_col} DESC) - n AS {rank_col}"
        )
    )
    return lookup_join(df, ranks, [count_col])
