"""Helpers for building small test tables and files."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedgauge.deliveries.selection import (
    MASTER_LAYOUT,
    MASTER_PREFIX,
    QUOTE_LAYOUT,
    QUOTE_PREFIX,
)
from feedgauge.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Iterable[Mapping | tuple]


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def make_quote(
    quote_date: str | date | None,
    instrument: int | None = 1,
    place: int | None = 10,
    asset_class: str = "actions",
    loaded: str | date | None = None,
    prices: Mapping[str, float] | None = None,
    **overrides,
) -> dict:
    """Build a quote row, by default with a closing price and in the Europe shard for its year."""
    return {
        "asset_class": asset_class,
        "continent": "europe",
        "shard_year": day(quote_date).year if quote_date else 2024,
        "date_cotation": day(quote_date),
        "identifiant": instrument,
        "place": place,
        "date_loading": day(loaded),
        **({"cours_cloture_trade": 1.0} if prices is None else prices),
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from mappings or tuples of leading values. Omitted columns are null."""
    columns = TABLES[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_store(folder: Path, **tables: Rows) -> str:
    """Write a Parquet store with the given rows and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_file(path: Path, *lines: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return path


def deliver(
    supplier: Path,
    dated: str,
    *lines: str,
    prefix: str,
    header: Iterable[str],
    sep: str = ",",
) -> Path:
    """Write a CSV file to the supplier's snapshot for ``dated``, named with an 08:00 timestamp."""
    path = supplier / f"{prefix}{dated}" / "csv" / f"file_{dated}-08-00-00.csv"
    return write_file(path, sep.join(header), *lines)


deliver_master = partial(deliver, prefix=MASTER_PREFIX, header=MASTER_LAYOUT)
deliver_quotes = partial(deliver, prefix=QUOTE_PREFIX, header=QUOTE_LAYOUT)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(folder: Path) -> set[str]:
    """List the non-hidden Parquet files under ``folder``. Rewritten data gets new file names."""
    rel_paths = (path.relative_to(folder) for path in folder.rglob("*.parquet"))
    return {
        str(path)
        for path in rel_paths
        if not any(part[0] in "_." for part in path.parts)
    }


def count_rows_written(folder: Path, since: Collection[str] = ()) -> int:
    """Count the rows in data files not in ``since``, an earlier ``list_data_files`` result."""
    return sum(
        pq.read_metadata(folder / name).num_rows
        for name in list_data_files(folder) - set(since)
    )
