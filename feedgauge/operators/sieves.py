"""A Bloom-style filter that identifies rows with no join match without shuffling them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast bitmap at 2**19 words, regardless of the number of keys.
_HASH_BITS = 25


def with_may_match(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add ``_may_match``, which is false only if no row of ``keys_df`` has the same values.

    Each key sets one bit in a bitmap. More keys cause more false positives, never false negatives.
    """
    column_types = dict(df.dtypes)
    keys_sql = ", ".join(
        f"CAST({name} AS {column_types[name]})" for name in keys_df.columns
    )
    bit_index = f"shiftrightunsigned(xxhash64({keys_sql}), {64 - _HASH_BITS})"
    word_index = f"{bit_index} DIV 64 AS _word"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = keys_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return (
        df.selectExpr("*", word_index)
        .join(F.broadcast(bitmap), "_word", "left")
        .selectExpr(
            *df.columns, f"(coalesce(_bits, 0) & {bit_mask}) != 0 AS _may_match"
        )
    )
