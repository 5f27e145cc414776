"""Read Parquet with an explicit schema, distinguishing missing columns from null values.

Spark fills a column that is missing from a file with its *existence default*. Using a sentinel as
the default for each required column lets the scan detect files that lack it, so every file is
validated on read and no footer is opened twice.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.types import StructType

from feedgauge.schemas import to_ddl
from feedgauge.storage.filesystem import escape_glob

_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column>'",
    "int": "-2147483611",
    "bigint": "-9223372036854775783L",
    "double": "-1.7976931348E308D",
    "date": "DATE '9999-11-29'",
}


def read_with_required_columns(
    reader: DataFrameReader,
    paths: Sequence[str],
    columns: Mapping[str, str],
    required: Collection[str],
) -> DataFrame:
    """Read the given columns from Parquet. The scan fails if a file lacks a required column."""
    if not required:
        return reader.schema(to_ddl(columns)).parquet(*map(escape_glob, paths))
    schema = StructType.fromDDL(to_ddl(columns))
    for name in required:
        schema[name].metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[columns[name]]
        }
    when_clauses = " ".join(
        f"WHEN {name} = {_MISSING_COLUMN_SENTINELS[columns[name]]} THEN '{name}'"
        for name in required
    )
    error_message_sql = f"'File ' || _metadata.file_path || ' lacks the column ' || CASE {when_clauses} END"
    has_missing_column = " OR ".join(
        f"{name} <=> {_MISSING_COLUMN_SENTINELS[columns[name]]}" for name in required
    )
    df = reader.schema(schema).parquet(*map(escape_glob, paths))
    return df.where(f"IF({has_missing_column}, raise_error({error_message_sql}), true)")
