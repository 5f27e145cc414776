"""Market data stores backed by a directory of Parquet tables or by a SQL source.

Missing or unreadable input raises an error, because a report built from incomplete quotes would
look like a feed outage.
"""

import posixpath
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from feedgauge.functions.pricing import get_price_fields
from feedgauge.functions.sql import is_in, literal
from feedgauge.operators.frames import union_by_name
from feedgauge.schemas import CONTINENTS, SHARD_KEYS, TABLES
from feedgauge.sources.databases import SqlSource
from feedgauge.sources.parquet_files import read_with_required_columns
from feedgauge.storage.filesystem import FileSystem, escape_glob

_QUOTE_KEY = ("date_cotation", "identifiant", "place")
_MASTER_KEY = ("code_valoren", "instrument_type")

# instrument_type is 64-bit in deliveries and 32-bit in older master files. The Parquet reader
# can widen types but not narrow them.
_STORED_TYPES = {"instrument_type": "bigint"}


@dataclass(frozen=True)
class FolderStore:
    """Parquet tables at ``root/name.parquet`` or ``root/name``, or at the paths in ``elsewhere``.

    Quotes are either a single unpartitioned table or partitioned by asset class, continent and
    year. When partitioned, a report reads all available continents and fails if one of the four
    expected continents is missing, unless ``allow_missing_shards`` is set.
    """

    spark: SparkSession
    root: str
    allow_missing_shards: bool = False
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or its stored schema if none is declared."""
        return self._read(name) if name in TABLES else self.as_stored(name)

    def as_stored(self, name: str, paths: Sequence[str] = ()) -> DataFrame:
        """Read a table, or a subset of its files, with schema merging enabled."""
        path = self.path(name)
        reader = self._reader(path, paths).option("mergeSchema", True)
        return reader.parquet(*map(escape_glob, paths or [path]))

    def files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read specific files or directories of a table with its declared schema."""
        return self._read(name, paths)

    def lookup_table(self, name: str) -> DataFrame:
        """Read a lookup table. The read fails if a file lacks a column required by the reports."""
        return self._read(name, required=_get_report_columns(name))

    def shards(self, asset_classes: Sequence[str], years: Sequence[int]) -> DataFrame:
        """Read quotes for the given asset classes and years without listing other shards' files.

        The read fails if a file lacks a key column or a price column for its asset class.
        """
        path = self.path("quotes")
        entries = FileSystem(self.spark, path).children(path)
        if any(entry.name.startswith("asset_class=") for entry in entries):
            return union_by_name(
                self._read(
                    "quotes",
                    self._shard_folders(path, name, years),
                    _get_shard_columns(name),
                )
                for name in asset_classes
            )
        required = {
            *SHARD_KEYS,
            *(column for name in asset_classes for column in _get_shard_columns(name)),
        }
        shard_filter = (
            f"{is_in('asset_class', asset_classes)} AND {is_in('shard_year', years)}"
        )
        return self._read("quotes", required=required).where(shard_filter)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may derive from it. A failure leaves it unchanged."""
        path = self._place(name)
        fs = FileSystem(self.spark, path)
        with fs.staging(posixpath.dirname(path)) as staging_path:
            df.write.parquet(staging_path)
            fs.swap(staging_path, path)

    def path(self, name: str) -> str:
        """Return the table's current path, or raise if the table is not found."""
        path = self._place(name)
        return FileSystem(self.spark, path).current(path)

    def _place(self, name: str) -> str:
        if name in self.elsewhere:
            return self.elsewhere[name]
        fs = FileSystem(self.spark, self.root)
        candidates = [f"{self.root}/{name}.parquet", f"{self.root}/{name}"]
        matches = [path for path in candidates if fs.exists(path)]
        matches = matches or [path for path in candidates if fs.current(path) != path]
        if not matches:
            raise FileNotFoundError(f"There is no table {name} in {self.root}")
        if matches == candidates:
            raise ValueError(f"Table {name} is ambiguous: both of {candidates} exist")
        return matches[0]

    def _shard_folders(
        self, path: str, asset_class: str, years: Sequence[int]
    ) -> list[str]:
        class_dir = f"{path}/asset_class={asset_class}"
        year_dirs = [f"shard_year={year}" for year in years]
        shards = FileSystem(self.spark, path).descendants(class_dir, 2)
        found = [
            f"{class_dir}/{continent}/{year}"
            for continent, year in shards
            if year in year_dirs
        ]
        expected = {
            f"{class_dir}/continent={name}/{year}"
            for name, year in product(CONTINENTS, year_dirs)
        }
        missing = sorted(expected.difference(found))
        if not found or (missing and not self.allow_missing_shards):
            raise FileNotFoundError(f"Missing shards: {missing}")
        return found

    def _reader(self, base_path: str, paths: Sequence[str]) -> DataFrameReader:
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.option("basePath", base_path) if paths else reader

    def _read(
        self, name: str, paths: Sequence[str] = (), required: Collection[str] = ()
    ) -> DataFrame:
        path, schema = self.path(name), TABLES[name]
        read_schema = {
            column: _STORED_TYPES.get(column, dtype) for column, dtype in schema.items()
        }
        df = read_with_required_columns(
            self._reader(path, paths), paths or [path], read_schema, required
        )
        if df.dtypes == list(schema.items()):
            return df
        return df.selectExpr(
            *(
                (
                    column
                    if read_schema[column] == dtype
                    else f"try_cast({column} AS {dtype}) AS {column}"
                )
                for column, dtype in schema.items()
            )
        )


@dataclass(frozen=True)
class DatabaseStore:
    """A SQL source with one quote table per asset class, continent and year.

    ``shard_name`` is the table name template, formatted for each of the ``continents``.
    ``table_names`` maps lookup table names to source table names where they differ.
    """

    source: SqlSource
    shard_name: str = "quotes_{asset_class}_{continent}_{shard_year}"
    table_names: Mapping[str, str] = field(default_factory=dict)
    continents: Sequence[str] = CONTINENTS

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its source schema."""
        return self.source.table(self.table_names.get(name, name))

    def lookup_table(self, name: str) -> DataFrame:
        """Read a lookup table with its declared schema. Columns unused by reports are optional."""
        df = self.as_stored(name)
        _require_columns(df, name, _get_report_columns(name))
        return _conform_to_schema(df, name)

    def shards(self, asset_classes: Sequence[str], years: Sequence[int]) -> DataFrame:
        """Union the shard tables for the given asset classes and years, adding shard key columns."""
        shards = product(asset_classes, self.continents, years)
        return union_by_name(
            self._shard(dict(zip(SHARD_KEYS, shard, strict=True))) for shard in shards
        )

    def _shard(self, shard: Mapping[str, str | int]) -> DataFrame:
        name = self.shard_name.format(**shard)
        df = self.source.table(name)
        _require_columns(df, name, _get_shard_columns(shard["asset_class"]))
        shard_key_exprs = [
            f"{literal(value)} AS {column}" for column, value in shard.items()
        ]
        return _conform_to_schema(
            df.drop(*SHARD_KEYS).selectExpr("*", *shard_key_exprs), "quotes"
        )


Store = FolderStore | DatabaseStore


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the Parquet store in ``data_dir``."""
    return FolderStore(spark, data_dir).table(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the Parquet store in ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def _get_shard_columns(asset_class: str) -> list[str]:
    return [*_QUOTE_KEY, *get_price_fields(asset_class)]


def _get_report_columns(name: str) -> Collection[str]:
    return _MASTER_KEY if name == "instruments" else TABLES[name]


def _require_columns(df: DataFrame, name: str, required: Collection[str]) -> None:
    missing = sorted(set(required) - {column.lower() for column in df.columns})
    if missing:
        raise ValueError(f"Table {name} lacks the columns {missing}")


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    source_columns = {column.lower() for column in df.columns}
    return df.selectExpr(
        *(
            f"CAST({column if column in source_columns else 'NULL'} AS {dtype}) AS {column}"
            for column, dtype in TABLES[name].items()
        )
    )
