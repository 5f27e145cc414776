"""Table-level text cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedgauge.functions.sql import identifier, literal
from feedgauge.functions.text import (
    CONTROL_CHARACTERS,
    file_safe_name,
    file_safe_stem,
    is_blank_name,
    strip_control_characters,
)
from feedgauge.operators.lookup import lookup_join
from feedgauge.storage.workspace import checkpoint


def remove_control_characters(df: DataFrame) -> DataFrame:
    """Strip control characters from string columns, adding the count per row as ``n_removed``."""
    string_columns = {
        field.name: identifier(field.name)
        for field in df.schema.fields
        if isinstance(field.dataType, StringType)
    }
    count_exprs = [
        f"coalesce(regexp_count({column}, {literal(CONTROL_CHARACTERS)}), 0)"
        for column in string_columns.values()
    ]
    cleaned = {
        name: F.expr(strip_control_characters(column))
        for name, column in string_columns.items()
    }
    return df.withColumns(
        {**cleaned, "n_removed": F.expr(" + ".join(["0", *count_exprs]))}
    )


def build_export_names(df: DataFrame, column: str) -> DataFrame:
    """Build a sanitised file name for each distinct non-null value of a column.

    ``n_sharing`` counts the values with the same ``safe_name``; more than one means a collision.
    """
    quoted_column = identifier(column)
    names = checkpoint(
        df.selectExpr(quoted_column)
        .dropna()
        .distinct()
        .selectExpr(
            quoted_column,
            f"{file_safe_stem(quoted_column)} AS safe_name",
            f"{is_blank_name(quoted_column)} AS is_fallback",
            f"{file_safe_name(quoted_column)} AS file_name",
        )
    )
    collisions = names.groupBy("safe_name").agg(F.expr("count(*) AS n")).where("n > 1")
    return lookup_join(names, collisions, ["safe_name"], "left").selectExpr(
        quoted_column,
        "safe_name",
        "is_fallback",
        "coalesce(n, 1) AS n_sharing",
        "file_name",
    )
