"""Compare a query's result with the output of its SQL specification in DuckDB."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from feedgauge.schemas import TABLES
from feedgauge.session import run_in_parallel
from feedgauge.specifications import get_specification

_DISALLOWED_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return pa.table(connection.sql(sql))


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames checkpointed, written or collected in the block."""
    plans: list[str] = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(DataFrame, name, with_plan_capture(getattr(DataFrame, name)))
        patch.setattr(
            DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
        )
        yield plans


def find_disallowed_plan_nodes(plans: list[str]) -> list[str]:
    return [
        node for node in _DISALLOWED_PLAN_NODES if any(node in plan for plan in plans)
    ]


def assert_meets_specification(
    query: Callable, stores: Mapping[str, tuple[SparkSession, str]]
) -> None:
    """Assert that the query matches its SQL spec on each store, with no cross joins or Python UDFs."""

    def check_store(name: str) -> None:
        spark, data_dir = stores[name]
        result = query(spark, data_dir)
        assert_tables_equal(
            result.toArrow(), run_sql(get_specification(query), data_dir), name
        )

    with recorded_plans() as plans:
        run_in_parallel(stores["sample"][0], check_store, stores)
    assert find_disallowed_plan_nodes(plans) == []


def assert_tables_equal(actual: pa.Table, expected: pa.Table, label: str = "") -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert _get_column_types(actual) == _get_column_types(expected), label
    actual_rows = _get_sorted_rows(actual)
    expected_rows = _get_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{label}: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows), label


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
