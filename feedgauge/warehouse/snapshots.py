"""Publish SQL query results as versioned snapshots and compute diffs between versions."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from feedgauge.functions.sql import exprs, identifier
from feedgauge.sources.databases import SqlSource
from feedgauge.storage.versions import Version, VersionedCatalog

# Months in which each listing was quoted in the year up to :as_of, excluding quotes loaded later.
MONTHLY_PRESENCE_SQL = """
    SELECT DISTINCT asset_class, place AS exchange_code, identifiant,
        year(date_cotation) AS year, month(date_cotation) AS month
    FROM {quotes}
    WHERE place IS NOT NULL AND identifiant IS NOT NULL
        AND date_cotation BETWEEN date_sub(:as_of, 365) AND :as_of
        AND (date_loading IS NULL OR date_loading <= :as_of)"""


def publish_query(
    source: SqlSource,
    sql: str,
    parameters: Mapping[str, Any],
    catalog: VersionedCatalog,
    base_name: str,
) -> Version:
    """Publish a query's result as the next version. Nothing is published if the query fails."""
    return catalog.publish(source.query(sql, parameters), base_name)


def diff_versions(
    current: DataFrame, previous: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Count current rows and distinct added and removed rows for each group in either version."""
    combined = current.selectExpr("*", "true AS _is_current")
    if previous is not None:
        combined = combined.unionByName(
            previous.selectExpr("*", "false AS _is_current")
        )
    return (
        combined.groupBy(*map(identifier, current.columns))
        .agg(
            *exprs(
                "count_if(_is_current) AS _n_now", "bool_and(_is_current) AS _is_added"
            )
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(_n_now) AS n_rows",
                "count_if(_is_added) AS n_added",
                "count_if(_n_now = 0) AS n_removed",
            )
        )
    )
