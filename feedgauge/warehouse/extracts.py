"""CSV extracts of source tables, optionally reused as a cache.

An extract is a folder of CSV part files, so tasks can write and read it in parallel.
"""

import hashlib
import json
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.functions.text import FALLBACK_NAME
from feedgauge.sources.databases import SqlSource
from feedgauge.sources.stores import Store
from feedgauge.storage.csv_files import csv_writer, read_csv
from feedgauge.storage.filesystem import FileSystem
from feedgauge.storage.tables import replacing

TableSource = SqlSource | Store

# Metadata file with the schema and the part file count, which is used to detect missing parts.
_CONTENTS_FILE = "_contents.json"


def extract_name(file_name: str) -> str:
    """Sanitise a name as ``functions.text.file_safe_name`` does, and ensure it ends in .csv."""
    safe_name = "".join(
        char if char in "_-. " or unicodedata.category(char)[0] in "LN" else "_"
        for char in file_name
    )
    if set(safe_name) <= {"_", " "}:
        safe_name = FALLBACK_NAME + hashlib.sha256(file_name.encode()).hexdigest()
    return safe_name.removesuffix(".csv") + ".csv"


def extract_table(
    source: TableSource, table: str, file_name: str, data_dir: str, reuse: bool = False
) -> DataFrame:
    """Extract a table to CSV in ``data_dir``, overwriting any previous extract, and read it back.

    With ``reuse``, a complete extract of that name is returned regardless of age, without reading
    the source. All values round-trip except empty strings, which are read back as null. All source
    columns are preserved, and a failed write leaves the previous extract usable.
    """
    path = f"{data_dir}/{extract_name(file_name)}"
    schema = _read_extract_schema(source.spark, path) if reuse else None
    if schema is None:
        df = (
            source.as_stored(table)
            if isinstance(source, Store)
            else source.table(table)
        )
        schema = _write(df, path)
    return read_csv(source.spark, FileSystem(source.spark, path).current(path), schema)


def has_extract(spark: SparkSession, file_name: str, data_dir: str) -> bool:
    """Return whether a complete extract with the given name exists."""
    return (
        _read_extract_schema(spark, f"{data_dir}/{extract_name(file_name)}") is not None
    )


def _write(df: DataFrame, path: str) -> StructType:
    # In a single-column table, an unquoted null would be an empty line, which readers skip.
    writer = csv_writer(df).option("quoteAll", len(df.columns) == 1)
    fs = FileSystem(df.sparkSession, path)
    with replacing(df.sparkSession, path) as staging_dir:
        writer.save(staging_dir)
        metadata = {
            "schema": df.schema.jsonValue(),
            "n_parts": len(fs.children(staging_dir)),
        }
        fs.write_text(f"{staging_dir}/{_CONTENTS_FILE}", json.dumps(metadata))
    return df.schema


def _read_extract_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return an extract's schema, or None if it is absent, unfinished or missing a part file."""
    fs = FileSystem(spark, path)
    path = fs.current(path)
    if not fs.exists(f"{path}/{_CONTENTS_FILE}"):
        return None
    metadata = json.loads(fs.read_text(f"{path}/{_CONTENTS_FILE}"))
    is_complete = metadata["n_parts"] == len(fs.children(path))
    return StructType.fromJson(metadata["schema"]) if is_complete else None
