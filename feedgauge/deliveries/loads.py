"""Incremental, idempotent loading of delivery files, with line-level lineage."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.deliveries import ledger
from feedgauge.deliveries.selection import (
    MASTER_LAYOUT,
    MASTER_PREFIX,
    QUOTE_LAYOUT,
    QUOTE_PREFIX,
    TIMESTAMPED_NAME_PATTERN,
    get_current_deliveries,
    deliveries,
)
from feedgauge.functions.delimited import VALUE_TYPES
from feedgauge.functions.sql import all_present, identifier, is_in, literal
from feedgauge.schemas import (
    ASSET_CLASSES,
    CONTINENTS,
    SHARD_KEYS,
    TABLES,
    validate_table_name,
    to_ddl,
)
from feedgauge.sources.delimited import (
    LINE_COLUMNS,
    DelimitedFiles,
    Layout,
    layout_status_sql,
)
from feedgauge.sources.landing import Landing
from feedgauge.storage.filesystem import FileSystem
from feedgauge.storage.tables import UNPARTITIONED, AppendOnlyTables, Partitioning
from feedgauge.storage.workspace import checkpoint, scratch
from feedgauge.warehouse import profiling

LINEAGE_COLUMNS = {"file_id": "bigint", "line_no": "bigint"}

_QUARANTINE_SCHEMA = f"{to_ddl(LINEAGE_COLUMNS)}, line string, fault string"
_COLUMN_SIZES_SCHEMA = "position int, column_name string, kind string, max_length int"


def layout_columns(layout: Layout) -> dict[str, str]:
    """Map each column in a layout to its Spark type."""
    return {
        name: VALUE_TYPES[value_type].spark_type for name, value_type in layout.items()
    }


class DeliveryTable:
    """An append-only delivery table in ``root``, with its quarantine and ledger tables.

    All three are appended to atomically, so a file is in the ledger if and only if its lines were
    ingested, and an interrupted load is safe to rerun. If a file has grown since the last load,
    its new lines are ingested. The ledger records each file's range of ``date_column``, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        layout: Layout,
        date_column: str | None = None,
        partitioning: Partitioning = UNPARTITIONED,
    ):
        self.name = validate_table_name(name)
        self.layout = layout
        self._spark = spark
        self._root = root
        self._dated_by = identifier(date_column) if date_column else "NULL"
        self._tables = AppendOnlyTables(spark, root, {name: partitioning})

    @property
    def columns(self) -> Mapping[str, str]:
        return {**LINEAGE_COLUMNS, **layout_columns(self.layout)}

    def rows(self) -> DataFrame:
        """Return the loaded rows with their source file ID and line number."""
        return self._tables.read(self.name, to_ddl(self.columns))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason (``fault``)."""
        return self._tables.read(f"{self.name}_quarantine", _QUARANTINE_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return one row per processed file, with its status (``verdict``) and line counts."""
        return ledger.summarize_by_file(self._entries())

    def take(
        self, landing: Landing, selected_files: DataFrame, **column_exprs: str
    ) -> None:
        """Ingest new lines from the selected files. Keyword arguments set columns from SQL."""
        with self._opened(landing, selected_files) as files:
            if files:
                derived = {name: F.expr(sql) for name, sql in column_exprs.items()}
                self._append(
                    files,
                    files.checked(self.layout, ["data_path"]).withColumns(derived),
                )

    def _entries(self) -> DataFrame:
        return self._tables.read(f"{self.name}_ledger", ledger.LEDGER_SCHEMA)

    @contextmanager
    def _opened(
        self, landing: Landing, selected_files: DataFrame
    ) -> Iterator[DelimitedFiles | None]:
        """Yield the new and modified files, or None. Their lines are staged until the load ends."""
        self._tables.recover()
        pending = checkpoint(ledger.find_pending_files(selected_files, self._entries()))
        with scratch(self._spark) as save:
            yield None if pending.isEmpty() else landing.open(pending, save)

    def _append(self, files: DelimitedFiles, validated_lines: DataFrame) -> None:
        lines = ledger.flag_new_lines(validated_lines, files.files).persist()
        try:
            status_sql = layout_status_sql(self.layout)
            entries = ledger.build_ledger_entries(
                files.files, lines, status_sql, self._dated_by
            )
            rejected = lines.where("is_new AND fault IS NOT NULL").select(
                *LINE_COLUMNS, "fault"
            )
            tables = self._tables_for(lines.where("is_new AND fault IS NULL"))
            tables |= {
                f"{self.name}_quarantine": rejected,
                f"{self.name}_ledger": entries,
            }
            self._tables.append(uuid.uuid4().hex, tables)
        finally:
            lines.unpersist()

    def _tables_for(self, valid_lines: DataFrame) -> dict[str, DataFrame]:
        """Project valid lines onto the table schema, filling missing columns with nulls."""
        select_exprs = [
            (
                identifier(name)
                if name in valid_lines.columns
                else f"CAST(NULL AS {data_type})"
            )
            for name, data_type in self.columns.items()
        ]
        return {self.name: valid_lines.selectExpr(*select_exprs).toDF(*self.columns)}


class DatedSnapshotLoader(DeliveryTable):
    """Loads dated snapshots of suppliers' latest deliveries in any layout, auto-sizing columns."""

    @property
    def columns(self) -> Mapping[str, str]:
        return {"date_loading": "date", "data_path": "string", **super().columns}

    def load_newest(
        self,
        landing: Landing,
        load_date: date,
        by_name: bool = False,
        prefix: str = MASTER_PREFIX,
        name_pattern: str = TIMESTAMPED_NAME_PATTERN,
    ) -> None:
        """Append the latest delivery from each supplier's latest snapshot.

        A delivery that does not match the layout is rejected, with no fallback to an older one.
        """
        selected_files = get_current_deliveries(landing, prefix, by_name, name_pattern)
        self.take(landing, selected_files, date_loading=literal(load_date))

    def sizes(self) -> DataFrame:
        """Return each column's value type and maximum length per load."""
        return self._tables.read(f"{self.name}_sizes", _COLUMN_SIZES_SCHEMA)

    def _tables_for(self, valid_lines: DataFrame) -> dict[str, DataFrame]:
        """Build the output tables and write the DDL, sizing or widening columns to fit the load."""
        rows = super()._tables_for(valid_lines)[self.name]
        sizes = checkpoint(profiling.measure_column_sizes(rows))
        types = profiling.infer_storage_types(self.sizes().unionByName(sizes))
        FileSystem(self._spark, self._root).write_text(
            f"{self._root}/{self.name}/_create_table.sql",
            profiling.create_table_statement(self.name, types),
        )
        return {
            self.name: profiling.downcast_integers(rows, types),
            f"{self.name}_sizes": sizes,
        }


class MasterSnapshotLoader(DatedSnapshotLoader):
    """Loads dated snapshots of the suppliers' instrument masters."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "master_loads", MASTER_LAYOUT, "date_maj")


class QuoteShards(DeliveryTable):
    """The sharded ``quotes`` table of the store in ``root``, which the reports read."""

    columns = {**TABLES["quotes"], **LINEAGE_COLUMNS}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            "quotes",
            QUOTE_LAYOUT,
            "date_cotation",
            Partitioning(SHARD_KEYS),
        )

    def load(self, landing: Landing, load_date: date) -> None:
        """Append new quote deliveries, quarantining lines with a partial key or no valid shard."""
        has_valid_key = f"""{all_present("date_cotation", "identifiant", "place")}
            AND {is_in("asset_class", ASSET_CLASSES)} AND {is_in("continent", CONTINENTS)}"""
        self.take(
            landing,
            deliveries(landing, QUOTE_PREFIX),
            fault=f"coalesce(fault, IF({has_valid_key}, NULL, 'bad_key'))",
            shard_year="year(date_cotation)",
            date_loading=literal(load_date),
        )

    def outcomes(self) -> DataFrame:
        """Return each delivered line's ``outcome``, with its stored values if it was loaded."""
        value_columns = [
            *SHARD_KEYS,
            *(name for name in self.layout if name not in SHARD_KEYS),
        ]
        delivered = self.rows().where("file_id IS NOT NULL")
        loaded = delivered.selectExpr(
            *LINEAGE_COLUMNS, "'loaded' AS outcome", *value_columns
        )
        rejected = self.quarantine().selectExpr(*LINEAGE_COLUMNS, "fault AS outcome")
        return loaded.unionByName(rejected, allowMissingColumns=True)
