"""Lag and lead over window partitions that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_nearest_value(
    df: DataFrame,
    value_sql: str,
    output_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    ahead: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the key's previous non-null ``value_sql``, or the next if ``ahead``.

    This is ``lag`` or ``lead`` ignoring nulls, without sorting a whole key in one task. ``block``
    is an expression that splits a key's rows into blocks and must be non-decreasing in ``order``.
    Rows are sorted within their block, and one row per block carries values across boundaries.
    ``df`` is read twice.
    """
    agg_func, direction = ("min_by", "DESC") if ahead else ("max_by", "ASC")
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(f"{column} {direction}" for column in order)

    df = df.selectExpr("*", f"{block} AS _block", f"{value_sql} AS _value")
    sort_key = f"IF(_value IS NOT NULL, struct({', '.join(order)}), NULL)"
    boundary_values = (
        df.groupBy(*keys, "_block")
        .agg(F.expr(f"{agg_func}(_value, {sort_key}) AS _edge"))
        .selectExpr(
            *keys,
            "_block",
            f"""last(_edge, true) OVER (
                PARTITION BY {keys_sql} ORDER BY _block {direction} {preceding_frame}) AS _carried""",
        )
    )
    nearest_in_block = f"""last(_value, true) OVER (
        PARTITION BY {keys_sql}, _block ORDER BY {order_sql} {preceding_frame})"""
    return (
        df.join(boundary_values, [*keys, "_block"])
        .withColumn(output_col, F.expr(f"coalesce({nearest_in_block}, _carried)"))
        .drop("_block", "_value", "_carried")
    )
