"""Schema and data type validation for input files and tables."""

from pyspark.sql import DataFrame

from feedgauge.functions.delimited import try_cast_text
from feedgauge.functions.sql import exprs, literal
from feedgauge.sources.delimited import DelimitedFiles, Layout, layout_status_sql
from feedgauge.warehouse.profiling import get_column_kind


class MissingColumnsError(ValueError):
    """One or more expected columns are missing."""


class ColumnOrderError(ValueError):
    """All expected columns are present, but they do not come first in the expected order."""


def validate_schema(df: DataFrame, layout: Layout) -> None:
    """Raise if the leading columns of ``df`` do not match the layout's names, order and types."""
    missing_columns = [name for name in layout if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(f"{missing_columns} not among {df.columns}")
    leading_fields = df.schema.fields[: len(layout)]
    if [field.name for field in leading_fields] != list(layout):
        raise ColumnOrderError(f"Expected {list(layout)} first, found {df.columns}")
    actual_types = {field.name: get_column_kind(field) for field in leading_fields}
    if actual_types != dict(layout):
        raise TypeError(f"Expected {dict(layout)}, found {actual_types}")


def check_layouts(files: DelimitedFiles, layout: Layout) -> DataFrame:
    """Validate each file's header and count the lines that do not match that header."""
    counts = (
        files.split()
        .groupBy("file_id")
        .agg(*exprs("count(*) AS n_lines", "count_if(fields IS NULL) AS n_malformed"))
    )
    header_statuses = files.files.selectExpr(
        "file_id",
        f"{layout_status_sql(layout)} AS verdict",
        "array_size(columns) AS n_columns",
    )
    return header_statuses.join(counts, "file_id", "left").fillna(0)


def check_types(files: DelimitedFiles, layout: Layout) -> DataFrame:
    """Count missing, valid and invalid values per file and leading column.

    Also reports the first invalid value. Types are matched by position, regardless of header
    names. Files with fewer columns than the layout are skipped.
    """
    expected_types = list(layout.values())
    eligible_files = files.where(f"array_size(columns) >= {len(expected_types)}")
    cast_checks = " ".join(
        f"WHEN {column_no} THEN {try_cast_text('value', dtype)} IS NOT NULL"
        for column_no, dtype in enumerate(expected_types, start=1)
    )
    # Pre-aggregate valid values to keep their text out of the aggregation buffers.
    counts = (
        eligible_files.values()
        .where(f"column_no <= {len(expected_types)}")
        .selectExpr("*", f"IF(CASE column_no {cast_checks} END, NULL, value) AS misfit")
        .groupBy("file_id", "column_no", "misfit")
        .agg(
            *exprs(
                "count(*) AS n", "count(value) AS n_values", "min(line_no) AS line_no"
            )
        )
        .selectExpr("*", "IF(misfit IS NULL, NULL, line_no) AS misfit_line")
        .groupBy("file_id", "column_no")
        .agg(
            *exprs(
                "sum(n - n_values) AS n_missing",
                "sum(IF(misfit IS NULL, n_values, 0)) AS n_fitting",
                "sum(IF(misfit IS NULL, 0, n)) AS n_misfits",
                "min(misfit_line) AS first_misfit_line",
                "min_by(misfit, misfit_line) AS first_misfit",
            )
        )
    )
    expected_columns = eligible_files.files.selectExpr(
        "file_id",
        f"posexplode(array({', '.join(map(literal, expected_types))})) AS (position, kind)",
    ).selectExpr("file_id", "position + 1 AS column_no", "kind AS expected_type")
    result = expected_columns.join(counts, ["file_id", "column_no"], "left")
    return result.fillna(0, ["n_missing", "n_fitting", "n_misfits"])
