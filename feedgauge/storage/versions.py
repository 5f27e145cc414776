"""Publish tables with incrementing versions, such as ``name_v001`` or ``name_v002_20240604``."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.sql import identifier, literal
from feedgauge.schemas import validate_table_name
from feedgauge.sources.local import create_local_dataframe
from feedgauge.storage.filesystem import FileSystem, escape_glob


@dataclass(frozen=True)
class Version:
    number: int
    table_name: str


class VersionedCatalog:
    """A directory of versioned Parquet tables that are immutable once published.

    A version is skipped if it currently exists in the session catalog (in ``namespace``, or the
    current namespace by default) or in the ``table_name`` column of ``reserved_df``. If
    ``namespace`` is set, each version is also registered there and can be read by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reserved_df: DataFrame | None = None,
        namespace: str | None = None,
    ):
        self._spark = spark
        self._root = root
        self._reserved = reserved_df
        self._namespace = namespace
        self._files = FileSystem(spark, root)

    def read(self, table_name: str) -> DataFrame:
        if self._namespace:
            return self._spark.table(f"{self._namespace}.{identifier(table_name)}")
        return self._spark.read.parquet(escape_glob(f"{self._root}/{table_name}"))

    def next_version(self, base_name: str, dated: date | None = None) -> Version:
        """Return the highest existing version of ``base_name`` plus one. Gaps are not filled."""
        prefix = f"{validate_table_name(base_name)}_v"
        version_expr = (
            f"regexp_extract(substr(table_name, {len(prefix) + 1}), '^[0-9]+', 0)"
        )
        (max_version,) = (
            self._taken_names()
            .where(f"startswith(table_name, {literal(prefix)})")
            .selectExpr(f"max(CAST(nullif({version_expr}, '') AS decimal(38, 0)))")
            .first()
        )
        number = int(max_version or 0) + 1
        suffix = f"_{dated:%Y%m%d}" if dated else ""
        return Version(number, f"{prefix}{number:03d}{suffix}")

    def publish(
        self, df: DataFrame, base_name: str, dated: date | None = None
    ) -> Version:
        """Write ``df`` as the next version, which becomes visible only once it is complete."""
        version = self.next_version(base_name, dated)
        path = f"{self._root}/{version.table_name}"
        with self._files.staging(self._root) as staging_path:
            df.write.parquet(staging_path)
            self._files.publish(staging_path, path)
        if self._namespace:
            qualified_name = f"{self._namespace}.{identifier(version.table_name)}"
            self._spark.catalog.createTable(
                qualified_name, self._files.entry(path).path, "parquet"
            )
        return version

    def _taken_names(self) -> DataFrame:
        published_names = [(entry.name,) for entry in self._files.children(self._root)]
        namespace_clause = f"IN {self._namespace}" if self._namespace else ""
        names_df = create_local_dataframe(
            self._spark, published_names, "table_name string"
        )
        names_df = names_df.union(
            self._spark.sql(f"SHOW TABLES {namespace_clause}").select("tableName")
        )
        return (
            names_df
            if self._reserved is None
            else names_df.union(self._reserved.select("table_name"))
        )
