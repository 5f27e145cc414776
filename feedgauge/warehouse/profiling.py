"""Infer database column types from the data and generate CREATE TABLE statements."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from feedgauge.functions.sql import identifier, literal, map_column_values
from feedgauge.operators.frames import union_by_name
from feedgauge.storage.filesystem import FileSystem
from feedgauge.storage.workspace import checkpoint

# Supported Spark types and their kinds, named as in ``functions.delimited.VALUE_TYPES``.
_KINDS = (
    (IntegralType, "int"),
    ((FloatType, DoubleType), "float"),
    (BooleanType, "bool"),
    (DateType, "date"),
    ((TimestampType, TimestampNTZType), "timestamp"),
    (StringType, "text"),
)
_FIXED_STORAGE = {
    "float": "REAL",
    "bool": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}
_INTEGER_STORAGE = ("SMALLINT", "INTEGER", "BIGINT")


def get_column_kind(field: StructField) -> str:
    """Return a column's kind, raising ``TypeError`` for nested and other unsupported types."""
    for spark_types, kind in _KINDS:
        if isinstance(field.dataType, spark_types):
            return kind
    raise TypeError(
        f"Column {field.name} has the unsupported type {field.dataType.simpleString()}"
    )


def measure_column_sizes(df: DataFrame) -> DataFrame:
    """Return ``position``, ``column_name``, ``kind`` and ``max_length`` per column, in one pass."""

    def build_size_expr(position: int, field: StructField) -> str:
        kind = get_column_kind(field)
        column = identifier(field.name)
        # The longest integer is either the min or the max, so only those are cast to string.
        min_max_lengths = (
            f"length(CAST({agg}({column}) AS string))" for agg in ("min", "max")
        )
        lengths = {"int": ", ".join(min_max_lengths), "text": f"max(length({column}))"}
        length = (
            f"greatest({lengths[kind]}, 0)" if kind in lengths else "CAST(NULL AS int)"
        )
        return f"""struct({position} AS position, {literal(field.name)} AS column_name,
            '{kind}' AS kind, {length} AS max_length)"""

    size_exprs = ", ".join(
        build_size_expr(i, field) for i, field in enumerate(df.schema.fields)
    )
    summary = df.selectExpr("count(*) AS n_rows", f"array({size_exprs}) AS columns")
    return summary.selectExpr("inline(columns)")


def with_storage_type(sizes: DataFrame) -> DataFrame:
    """Add the narrowest ``storage_type`` that fits any value up to each column's ``max_length``."""
    return sizes.selectExpr(
        "*",
        f"""CASE
            WHEN kind = 'text' THEN 'VARCHAR(' || greatest(max_length, 1) || ')'
            WHEN kind != 'int' THEN {map_column_values("kind", _FIXED_STORAGE)}
            WHEN max_length <= 4 THEN 'SMALLINT'
            WHEN max_length <= 9 THEN 'INTEGER'
            ELSE 'BIGINT'
        END AS storage_type""",
    )


def infer_storage_types(sizes: DataFrame) -> dict[str, str]:
    """Map each column to a storage type that fits the sizes measured across one or more loads."""
    max_sizes = sizes.groupBy("position", "column_name", "kind").max("max_length")
    profile = with_storage_type(
        max_sizes.toDF("position", "column_name", "kind", "max_length")
    )
    return {row.column_name: row.storage_type for row in sorted(profile.collect())}


def downcast_integers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast integer columns to their storage types. Doubles are kept, as REAL loses precision."""
    integer_types = {
        name: sql_type
        for name, sql_type in types.items()
        if sql_type in _INTEGER_STORAGE
    }
    return df.withColumns(
        {
            name: df[identifier(name)].cast(sql_type)
            for name, sql_type in integer_types.items()
        }
    )


def create_table_statement(table_name: str, types: Mapping[str, str]) -> str:
    """Build a standard SQL CREATE TABLE IF NOT EXISTS statement, with ``date_loading`` first."""

    def quote_identifier(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    columns = {"date_loading": "DATE DEFAULT CURRENT_DATE"}
    columns |= {
        name: sql_type for name, sql_type in types.items() if name not in columns
    }
    body = ",\n".join(
        f"    {quote_identifier(name)} {sql_type}" for name, sql_type in columns.items()
    )
    return f"CREATE TABLE IF NOT EXISTS {quote_identifier(table_name)} (\n{body}\n);\n"


def profile_tables(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Profile each table's columns and write its DDL to ``output_dir/{table}.sql``."""
    sizes = union_by_name(
        measure_column_sizes(df).selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )
    profile = checkpoint(with_storage_type(sizes))
    columns = sorted(profile.collect())
    fs = FileSystem(profile.sparkSession, output_dir)
    for name in tables:
        types = {
            row.column_name: row.storage_type
            for row in columns
            if row.table_name == name
        }
        fs.write_text(f"{output_dir}/{name}.sql", create_table_statement(name, types))
    return profile
