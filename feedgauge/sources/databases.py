"""SQL sources backed by the session catalog or an external JDBC database.

Errors always propagate to the caller. A failed query is never returned as an empty table.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.sql import identifier


def _normalise_sql(sql: str) -> str:
    if not sql or not sql.strip():
        raise ValueError("The SQL text is empty")
    return sql.strip().removesuffix(";")


def _get_referenced_tables(spark: SparkSession, sql: str) -> set[str]:
    """Return the tables a query references, excluding CTEs, using Spark's parser."""
    plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(sql).treeString()
    cte_names = {
        name
        for names in re.findall(r"CTE \[(.*?)\]", plan)
        for name in names.split(", ")
    }
    return set(re.findall(r"'UnresolvedRelation \[(.*?)\], \[", plan)) - cte_names


@dataclass(frozen=True)
class CatalogSource:
    """Tables and views registered in the Spark session catalog."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        return self.spark.table(name)

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL, binding ``:name`` parameters as values. Raise if a parameter is unbound."""
        return self.spark.sql(_normalise_sql(sql), args=dict(parameters or {}))


@dataclass(frozen=True)
class Slices:
    """Settings for a parallel JDBC read over ``count`` connections, range-partitioned by a column.

    The bounds only determine the partition stride: out-of-range rows and nulls are still read.
    """

    column: str
    lower: int | date
    upper: int | date
    count: int


@dataclass(frozen=True)
class JdbcSource:
    """A database accessed with the caller's Spark JDBC options, such as ``url`` and ``user``.

    ``slices`` maps table name glob patterns to partitioning settings for parallel reads. Unmatched
    tables are read over a single connection.
    """

    spark: SparkSession
    connection: Mapping[str, str] = field(repr=False)
    slices: Mapping[str, Slices] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        matches = (
            spec for pattern, spec in self.slices.items() if fnmatchcase(name, pattern)
        )
        return self._load(self._options(name, next(matches, None)))

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run Spark SQL against the database's tables, with ``CatalogSource.query`` semantics.

        Spark binds the parameters and pushes filters down to the database. To reference a table in
        another schema, enclose the whole qualified name in a single pair of backticks.
        """
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        source = replace(self, spark=session)
        for name in _get_referenced_tables(session, _normalise_sql(sql)):
            source.table(name).createOrReplaceTempView(identifier(name))
        return CatalogSource(session).query(sql, parameters)

    def native_query(self, sql: str, partitioning: Slices | None = None) -> DataFrame:
        """Run a pass-through query in the database's native SQL dialect."""
        return self._load(
            self._options(f"({_normalise_sql(sql)}\n) source_query", partitioning)
        )

    def _options(self, relation: str, partitioning: Slices | None) -> dict[str, str]:
        """Build reader options for a table or subquery. ``fetchsize`` enables result streaming."""
        options = {"fetchsize": "10000", **self.connection, "dbtable": relation}
        if partitioning:
            options |= {
                "partitionColumn": partitioning.column,
                "lowerBound": str(partitioning.lower),
                "upperBound": str(partitioning.upper),
                "numPartitions": str(partitioning.count),
            }
        return options

    def _load(self, options: Mapping[str, str]) -> DataFrame:
        return self.spark.read.format("jdbc").options(**options).load()


SqlSource = CatalogSource | JdbcSource


def create_sql_source(
    spark: SparkSession,
    connection: Mapping[str, str] | None = None,
    partitioning: Mapping[str, Slices] | None = None,
) -> SqlSource:
    """Return a JDBC source if a connection is configured, otherwise a session catalog source."""
    return (
        JdbcSource(spark, connection, partitioning or {})
        if connection
        else CatalogSource(spark)
    )
