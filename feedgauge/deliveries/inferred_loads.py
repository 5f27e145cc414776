"""Load deliveries that have no predefined schema."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.deliveries.inference import infer_types
from feedgauge.deliveries.loads import (
    LINEAGE_COLUMNS,
    DatedSnapshotLoader,
    layout_columns,
)
from feedgauge.deliveries.selection import get_current_deliveries
from feedgauge.functions.delimited import VALUE_TYPES
from feedgauge.functions.sql import identifier, literal
from feedgauge.sources.delimited import DelimitedFiles
from feedgauge.sources.landing import Landing
from feedgauge.sources.local import create_local_dataframe
from feedgauge.warehouse import profiling

_INFERRED_TYPES = ("int", "float", "bool", "text")
_HEADER_SCHEMA = "column_no int, column_name string, kind string"
VALUES = """file_id bigint, line_no bigint, column_no int, column_name string, storage_type string,
    int_value bigint, float_value double, bool_value boolean, text_value string"""


class InferredTable(DatedSnapshotLoader):
    """Dated snapshot table for one supplier, with a schema inferred from the first readable file.

    Each column's type is the first of int, float and bool that all its values in that file can be
    cast to, falling back to text. Later files must start with the same columns, and their invalid
    rows are quarantined. Empty or conflicting column names are suffixed with their position.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        super().__init__(spark, root, name, {})
        self._tables.recover()
        self._adopt(self._stored_header().collect())

    @property
    def columns(self) -> Mapping[str, str]:
        dtypes = layout_columns(self.layout).values()
        names = _deduplicate_column_names(
            [column.column_name for column in self._header]
        )
        return {
            "date_loading": "date",
            **dict(zip(names, dtypes, strict=True)),
            **LINEAGE_COLUMNS,
        }

    def load(
        self, landing: Landing, prefix: str, name_pattern: str, load_date: date
    ) -> str:
        """Append the latest file matching ``name_pattern`` from the latest snapshot.

        Returns ``loaded``, ``unchanged``, ``absent`` or ``unreadable``. Never falls back to an
        older file.
        """
        selected_files = get_current_deliveries(
            landing, prefix, name_pattern=name_pattern
        )
        n_files = selected_files.count()
        if n_files > 1:
            raise ValueError("Each supplier's deliveries need a table of their own")
        if n_files == 0:
            return "absent"
        with self._opened(landing, selected_files) as files:
            if files:
                self._adopt(
                    self._stored_header().collect() or _infer_header(files).collect()
                )
                normalized = self._numbered(files)
                load_date_sql = f"{literal(load_date)} AS date_loading"
                self._append(
                    normalized,
                    normalized.checked(self.layout).selectExpr("*", load_date_sql),
                )
        if (
            self.ledger().join(selected_files, "file_id", "left_semi").first().verdict
            == "unreadable"
        ):
            return "unreadable"
        return "loaded" if files else "unchanged"

    def values(self) -> DataFrame:
        """Unpivot the table to one row per value, held in the ``*_value`` column for its type."""
        if not self._header:
            return create_local_dataframe(self._spark, [], VALUES)
        storage_types = profiling.infer_storage_types(self.sizes())

        def value_struct_sql(
            name: str, column_no: int, column_name: str, column_type: str
        ) -> str:
            value_fields = ", ".join(
                f"CAST({identifier(name) if dtype == column_type else 'NULL'}"
                f" AS {VALUE_TYPES[dtype].spark_type}) AS {dtype}_value"
                for dtype in _INFERRED_TYPES
            )
            return f"""struct({column_no} AS column_no, {literal(column_name)} AS column_name,
                '{storage_types[name]}' AS storage_type, {value_fields})"""

        names = list(self.columns)
        structs = ", ".join(
            value_struct_sql(names[column.column_no], *column)
            for column in self._header
        )
        return self.rows().selectExpr(*LINEAGE_COLUMNS, f"inline(array({structs}))")

    def _stored_header(self) -> DataFrame:
        return self._tables.read(f"{self.name}_header", _HEADER_SCHEMA).distinct()

    def _adopt(self, header: Sequence) -> None:
        """Set the header and derive the validation layout from it.

        The layout uses positional column names to avoid collisions with the loader's own columns.
        """
        self._header = sorted(header)
        self.layout = {
            f"column_{column.column_no}": column.kind for column in self._header
        }

    def _numbered(self, files: DelimitedFiles) -> DelimitedFiles:
        expected_names = F.lit([column.column_name for column in self._header]).cast(
            "array<string>"
        )
        positional_names = F.transform(
            "columns",
            lambda name, i: F.when(
                name == F.get(expected_names, i),
                F.concat(F.lit("column_"), (i + 1).cast("string")),
            ).otherwise(""),
        )
        return DelimitedFiles(
            files.files.withColumn("columns", positional_names), files.lines
        )

    def _tables_for(self, valid_df: DataFrame) -> dict[str, DataFrame]:
        if not self._header:
            return {}
        renamed_df = valid_df.select(
            "date_loading", *self.layout, *LINEAGE_COLUMNS
        ).toDF(*self.columns)
        header = create_local_dataframe(self._spark, self._header, _HEADER_SCHEMA)
        return super()._tables_for(renamed_df) | {f"{self.name}_header": header}


def _infer_header(files: DelimitedFiles) -> DataFrame:
    type_sql = "IF(inferred_type = 'empty', 'text', inferred_type) AS kind"
    return infer_types(files).selectExpr("column_no", "column_name", type_sql)


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    used_names = {"", "date_loading", *LINEAGE_COLUMNS}
    names = []
    for column_no, name in enumerate(header, 1):
        while name.lower() in used_names:
            name = f"{name}_{column_no}"
        used_names.add(name.lower())
        names.append(name)
    return names
