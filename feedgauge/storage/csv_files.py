"""Read and write UTF-8 CSV with a header and RFC 4180 quoting, so that values round-trip."""

import posixpath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from feedgauge.storage.filesystem import FileSystem, escape_glob

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Values may contain line breaks, so files are not splittable. Cap their size to keep reads parallel.
ROWS_PER_FILE = 2_000_000


def csv_writer(df: DataFrame, sep: str = ",") -> DataFrameWriter:
    """Return a writer that preserves whitespace and writes nulls and empty strings as empty fields."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        sep=sep,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``csv_writer`` output, failing on malformed rows or headers that don't match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        # The default is NUL, which would strip NUL characters from quoted values.
        charToEscapeQuoteEscaping='"',
    )
    return reader.csv(escape_glob(path))


def write_single_file(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a small single-partition DataFrame to one file, atomically replacing any existing one."""
    fs = FileSystem(df.sparkSession, path)
    with fs.staging(posixpath.dirname(path) or ".") as staging_path:
        csv_writer(df, sep).option("maxRecordsPerFile", 0).save(staging_path)
        (part_file,) = fs.children(staging_path)
        fs.publish(part_file.path, path, replace=True)
