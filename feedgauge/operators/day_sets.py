"""Exact sets of dates per key, stored as bitmasks.

Most coverage queries start from the distinct days on which each listing was quoted. A *day set*
packs nine weeks into one row: the keys, ``block_start``, and ``days``, where bit *n* represents
the date *n* days after ``block_start``. Masks are partially aggregated before the shuffle, so
duplicate quotes and hot keys are reduced map-side, and downstream joins and windows process one
row instead of up to 63.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.sql import exprs, partition_by
from feedgauge.operators.lookup import lookup_join

# Leave the sign bit of a long unused so that masks stay positive and arithmetic cannot overflow.
BLOCK_DAYS = 63


def pack_days(rows: DataFrame, keys: Sequence[str], **subsets: str) -> DataFrame:
    """Pack each key's ``quote_date`` values into day sets.

    Each keyword argument adds a mask of that name for the days on which a row met its SQL predicate.
    """
    offset = f"pmod(unix_date(quote_date), {BLOCK_DAYS})"
    bit = f"shiftleft(1L, {offset})"
    return rows.groupBy(
        *keys, F.expr(f"date_sub(quote_date, {offset}) AS block_start")
    ).agg(
        *exprs(
            f"bit_or({bit}) AS days",
            *(
                f"bit_or(IF({predicate}, {bit}, 0L)) AS {name}"
                for name, predicate in subsets.items()
            ),
        )
    )


def merge_days(day_sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union day sets at a coarser grain, such as across all listings of a feed."""
    return day_sets.groupBy(*keys, "block_start").agg(F.expr("bit_or(days) AS days"))


def keep_min_value_per_day(
    day_sets: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate each key's days, keeping each in the day set with the lowest ``value_col``."""
    preceding_window = f"""OVER ({partition_by(keys)}, block_start ORDER BY {value_col}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return day_sets.withColumn(
        "days", F.expr(f"days & ~coalesce(bit_or(days) {preceding_window}, 0)")
    )


def unpack_days(day_sets: DataFrame, *subsets: str) -> DataFrame:
    """Explode to one row per key and ``quote_date``, converting the subset masks to booleans."""
    flags = {name: F.expr(f"getbit({name}, day_offset) = 1") for name in subsets}
    return (
        _explode_days(day_sets)
        .withColumns(flags)
        .drop("block_start", "days", "day_offset")
    )


def count_by_day(day_sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_instruments`` per key and ``quote_date`` from instrument-level day sets."""
    days = unpack_days(day_sets)
    return days.groupBy(*keys, "quote_date").agg(F.expr("count(*) AS n_instruments"))


def unpack_with_next_date(day_sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and ``quote_date`` with the key's ``next_date``, or null if none."""
    days = _with_next_value(
        day_sets, keys, lambda offset: f"date_add(block_start, {offset})"
    )
    return days.selectExpr(*keys, "quote_date", "following AS next_date")


def unpack_date_spans(day_sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every ``day`` in each key's date range, flagging those ``present`` in the set."""
    gap_offsets = "sequence(0, coalesce(datediff(next_date, quote_date), 1) - 1)"
    return (
        unpack_with_next_date(day_sets, keys)
        .selectExpr("*", f"explode({gap_offsets}) AS since")
        .selectExpr(*keys, "date_add(quote_date, since) AS day", "since = 0 AS present")
    )


def count_skipped_days(
    day_sets: DataFrame, keys: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Count the days skipped between each ``quote_date`` and the key's next date as ``n_skipped``.

    A day only counts if another key in the same ``group`` has it. ``day_sets`` is read twice.
    """
    cumulative_window = f"OVER ({partition_by(group)} ORDER BY block_start)"
    calendars = merge_days(day_sets, group).selectExpr(
        *group,
        "block_start",
        "days AS calendar",
        f"sum(bit_count(days)) {cumulative_window} AS n_through",
    )

    def day_index_sql(offset: str) -> str:
        return f"(n_through - bit_count(shiftright(calendar, {offset} + 1)))"

    days = _with_next_value(
        lookup_join(day_sets, calendars, [*group, "block_start"]), keys, day_index_sql
    )
    n_skipped_sql = f"coalesce(following - {day_index_sql('day_offset')} - 1, 0)"
    return days.selectExpr(*keys, "quote_date", f"{n_skipped_sql} AS n_skipped")


def _with_next_value(
    day_sets: DataFrame, keys: Sequence[str], build_value_sql: Callable[[str], str]
) -> DataFrame:
    """Explode day sets and add ``following``: ``build_value_sql`` at the key's next day offset.

    Only the packed rows are sorted; within a block the next day is the next set bit.
    """
    block_window = f"OVER ({partition_by(keys)} ORDER BY block_start)"
    first_value = build_value_sql(_lowest_set_bit_sql("days"))
    remaining_bits = "shiftright(days, day_offset + 1)"
    next_in_block = build_value_sql(
        f"day_offset + 1 + {_lowest_set_bit_sql(remaining_bits)}"
    )
    days = _explode_days(
        day_sets.selectExpr("*", f"lead({first_value}) {block_window} AS after_block")
    )
    return days.selectExpr(
        "*", f"IF({remaining_bits} = 0, after_block, {next_in_block}) AS following"
    )


def _explode_days(day_sets: DataFrame) -> DataFrame:
    return (
        day_sets.selectExpr(
            "*", f"explode(sequence(0, {BLOCK_DAYS - 1})) AS day_offset"
        )
        .where("getbit(days, day_offset) = 1")
        .selectExpr("*", "date_add(block_start, day_offset) AS quote_date")
    )


def _lowest_set_bit_sql(mask: str) -> str:
    return f"bit_count(~{mask} & ({mask} - 1))"
