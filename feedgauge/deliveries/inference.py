"""Read delimited files with schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.delimited import SEPARATORS, try_cast_text
from feedgauge.functions.sql import exprs, identifier
from feedgauge.functions.text import matches_glob
from feedgauge.sources.delimited import DelimitedFiles
from feedgauge.sources.landing import open_files
from feedgauge.sources.local import create_local_dataframe
from feedgauge.sources.text_files import parts_of
from feedgauge.storage.filesystem import FileSystem

# Each value sets the bit of the first type it casts to. The bitmask determines the column type.
_INT, _FLOAT, _BOOL, _TEXT = 1, 2, 4, 8

_TYPE_BIT_SQL = f"""CASE
    WHEN value IS NULL THEN 0
    WHEN {try_cast_text("value", "int")} IS NOT NULL THEN {_INT}
    WHEN {try_cast_text("value", "float")} IS NOT NULL THEN {_FLOAT}
    WHEN {try_cast_text("value", "bool")} IS NOT NULL THEN {_BOOL}
    ELSE {_TEXT}
END"""

_INFERRED_TYPE_SQL = f"""CASE
    WHEN bits = 0 THEN 'empty'
    WHEN bits = {_INT} THEN 'int'
    WHEN bits IN ({_FLOAT}, {_INT | _FLOAT}) THEN 'float'
    WHEN bits = {_BOOL} THEN 'bool'
    ELSE 'text'
END"""


def infer_types(files: DelimitedFiles) -> DataFrame:
    """Infer the type of each column in each file.

    Uses the first of int, float and bool that all values can be cast to, falling back to text.
    """
    return _profile_columns(files).selectExpr(
        "file_id",
        "column_no",
        "column_name",
        f"{_INFERRED_TYPE_SQL} AS inferred_type",
        "n_values",
        "n_missing",
    )


def read_delimited_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    sep: str = ",",
    pattern: str | None = None,
    first_only: bool = False,
    skip_malformed: bool = False,
) -> DataFrame:
    """Read a delimited file with an inferred, nullable schema and register it as a temp view.

    If ``pattern`` is set, ``path`` is a directory and its matching files are unioned by column
    name. ``first_only`` reads only the first match by file name. Malformed lines raise
    ``ValueError`` unless ``skip_malformed`` is set.
    """
    if not table_name:
        raise ValueError("The table name is empty")
    if sep not in SEPARATORS:
        raise ValueError(f"The separator must be one of {SEPARATORS}, got {sep!r}")
    matches = _find(spark, path, sep, pattern)
    files = _with_unique_column_names(
        open_files(matches.sort("name").limit(1) if first_only else matches)
    )
    if file := files.files.where("columns IS NULL").first():
        raise ValueError(f"{file.name} has no readable header")
    if not skip_malformed and (
        line := files.split(["name"]).where("fields IS NULL").first()
    ):
        raise ValueError(
            f"Line {line.line_no} of {line.name} does not match its header"
        )

    columns = (
        _profile_columns(files)
        .groupBy("column_name")
        .agg(
            *exprs(
                "bit_or(bits) AS bits", "min(struct(file_id, column_no)) AS first_seen"
            )
        )
        .selectExpr(
            "first_seen",
            "column_name",
            f"IF(bits = 0, 'text', {_INFERRED_TYPE_SQL}) AS kind",
        )
    )
    dtypes = {column.column_name: column.kind for column in sorted(columns.collect())}
    raw_df = files.by_name(list(dtypes)).toDF(
        "file", "line", *(f"c{i}" for i in range(len(dtypes)))
    )
    cast_exprs = [
        try_cast_text(f"c{i}", dtype) for i, dtype in enumerate(dtypes.values())
    ]
    typed_df = raw_df.selectExpr(*cast_exprs).toDF(*dtypes)
    typed_df.createOrReplaceTempView(identifier(table_name))
    return typed_df


def _profile_columns(files: DelimitedFiles) -> DataFrame:
    """Compute value and null counts and the type bitmask ``bits`` per readable file and column."""
    column_stats = (
        files.values()
        .groupBy("file_id", "column_no")
        .agg(
            *exprs(
                f"bit_or({_TYPE_BIT_SQL}) AS bits",
                "count(value) AS n_values",
                "count(*) - count(value) AS n_missing",
            )
        )
    )
    columns = files.files.selectExpr(
        "file_id", "posexplode(columns) AS (position, column_name)"
    )
    indexed_columns = columns.selectExpr(
        "file_id", "position + 1 AS column_no", "column_name"
    )
    return indexed_columns.join(column_stats, ["file_id", "column_no"], "left").fillna(
        0
    )


def _find(spark: SparkSession, path: str, sep: str, pattern: str | None) -> DataFrame:
    fs = FileSystem(spark, path)
    target = fs.entry(path)
    entries = [target] if pattern is None else fs.children(path, hidden=True)
    rows = [
        (file_id, entry.name, [part.path for part in parts_of(fs, entry)], sep)
        for file_id, entry in enumerate(entries)
    ]
    candidates = create_local_dataframe(
        spark, rows, "file_id bigint, name string, paths array<string>, sep string"
    )
    matches = (
        candidates
        if pattern is None
        else candidates.where(matches_glob("name", pattern))
    )
    if matches.isEmpty():
        raise FileNotFoundError(f"No file in {path} matches {pattern}")
    return matches


def _with_unique_column_names(files: DelimitedFiles) -> DelimitedFiles:
    """Deduplicate column names by suffixing later occurrences with their position."""
    unique_names_sql = """transform(columns,
        (one, n) -> IF(array_position(columns, one) = n + 1, one, one || '_' || (n + 1)))"""
    return DelimitedFiles(
        files.files.withColumn("columns", F.expr(unique_names_sql)), files.lines
    )
