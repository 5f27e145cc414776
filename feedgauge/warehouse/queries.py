"""Maintenance queries for the Parquet store in ``data_dir``. Output goes to a new shared folder."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import REPORT_DATE
from feedgauge.functions.dates import daily_window, monthly_window
from feedgauge.functions.sql import exprs, literal
from feedgauge.operators.frames import union_by_name, estimate_num_partitions
from feedgauge.session import run_in_parallel
from feedgauge.sources.databases import CatalogSource, JdbcSource, Slices
from feedgauge.sources.stores import FolderStore, read_table
from feedgauge.storage.versions import VersionedCatalog
from feedgauge.storage.workspace import checkpoint, new_scratch_path
from feedgauge.warehouse import cleaning, exports, extracts, profiling, repairs, shards
from feedgauge.warehouse.corrections import CurrentQuotes

PRESENCE_SQL = """
    SELECT DISTINCT asset_class, date_cotation AS quote_date, identifiant AS instrument_id,
        place AS exchange_code
    FROM {quotes}
    WHERE identifiant IS NOT NULL AND {in_period}"""

CLASS_IN_PERIOD_SQL = """
    SELECT * FROM {quotes}
    WHERE asset_class = :class AND date_cotation BETWEEN :start AND :end"""


def sql_source_read(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Query a year's distinct quote keys with SQL, over JDBC if ``connection`` is given."""
    period = monthly_window(as_of)
    render_sql = partial(
        PRESENCE_SQL.format, in_period=period.contains("date_cotation")
    )
    if connection:
        partitioning = Slices("quote_date", period.start, period.end, count=52)
        return JdbcSource(spark, connection).native_query(
            render_sql(quotes="quotes"), partitioning
        )
    # Repartition to bound partition size, so that no task holds a whole scan's distinct keys.
    quotes = read_table(spark, data_dir, "quotes")
    with _temp_view(
        quotes.repartition(
            estimate_num_partitions(quotes), "identifiant", "date_cotation"
        )
    ) as view_name:
        return CatalogSource(spark).query(render_sql(quotes=view_name))


def parameterised_sql_read(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count quotes per exchange for three bindings of one parameterised query.

    The last asset class is a SQL injection string. It is bound as a value and so matches nothing.
    """
    bindings = [
        ("actions", daily_window(as_of)),
        ("fonds", monthly_window(as_of)),
        ("x' OR 'a'='a", monthly_window(as_of)),
    ]
    source = CatalogSource(spark)
    with _temp_view(read_table(spark, data_dir, "quotes")) as view_name:
        matched_quotes = union_by_name(
            source.query(
                CLASS_IN_PERIOD_SQL.format(quotes=view_name),
                {"class": asset_class, "start": period.start, "end": period.end},
            ).selectExpr(
                f"{binding_no} AS binding_no", "place AS exchange_code", "identifiant"
            )
            for binding_no, (asset_class, period) in enumerate(bindings, start=1)
        )
    return matched_quotes.groupBy("binding_no", "exchange_code").agg(
        *exprs("count(*) AS n_rows", "count(DISTINCT identifiant) AS n_instruments")
    )


def table_extract_to_csv(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Extract the instrument master to CSV under a sanitised name, and read it back."""
    store = FolderStore(spark, data_dir)
    folder = new_scratch_path(spark, "extracts")
    return extracts.extract_table(
        store, "instruments", f"instruments:{as_of:%Y/%m}", folder
    )


def cached_table_extract(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarise three requests for the quotes extract: a cache miss, a cache hit and a refresh.

    The first extracts quotes loaded by the end of last month. The second reuses that extract and
    so misses later loads; the third includes them.
    """
    quotes = read_table(spark, data_dir, "quotes")
    folder = new_scratch_path(spark, "extracts")
    month_end = as_of.replace(day=1) - timedelta(1)
    month_end_snapshot = quotes.where(f"date_loading <= {literal(month_end)}")
    totals_by_files: dict[frozenset[str], DataFrame] = {}

    def run_extract(call_no: int, source_df: DataFrame, reuse: bool) -> DataFrame:
        is_cached = reuse and extracts.has_extract(spark, "quotes", folder)
        with _temp_view(source_df) as view_name:
            df = extracts.extract_table(
                CatalogSource(spark), view_name, "quotes", folder, reuse
            )
        call_columns = exprs(
            f"{call_no} AS call_no", "asset_class", f"{is_cached} AS from_cache"
        )
        agg_exprs = exprs(
            "count(*) AS n_rows",
            "count(DISTINCT identifiant) AS n_instruments",
            "count(cours_cloture_trade) AS n_closes",
            "max(date_cotation) AS last_date",
        )
        # Part file names are unique per write, so the same set of files has the same totals.
        files = frozenset(df.inputFiles())
        if files not in totals_by_files:
            # Materialise now, because a later request overwrites the files.
            totals_by_files[files] = checkpoint(
                df.groupBy("asset_class").agg(*agg_exprs)
            )
        return totals_by_files[files].select(
            *call_columns, *exprs("* EXCEPT (asset_class)")
        )

    return union_by_name(
        [
            run_extract(1, month_end_snapshot, True),
            run_extract(2, quotes, True),
            run_extract(3, quotes, False),
        ]
    )


def export_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all quotes to CSV by exchange name, and count the exchanges and rows per folder."""
    store = FolderStore(spark, data_dir)
    folder = new_scratch_path(spark, "export")
    export_df = exports.export_quotes(
        store.as_stored("quotes"), store.table("exchanges"), folder
    )
    return exports.summarise_export(export_df, folder)


def quote_shard_store(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Shard the quotes, then report missing shards and rows stored under the wrong year."""
    store_dir = new_scratch_path(spark, "store")
    shards.write_shards(read_table(spark, data_dir, "quotes"), store_dir)
    sharded_quotes = read_table(spark, store_dir, "quotes")
    return shards.build_shard_inventory(sharded_quotes, monthly_window(as_of).years())


def quote_shard_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the quotes, move misplaced rows to the shards reports read, and reconcile counts."""
    store = FolderStore(spark, new_scratch_path(spark, "store"))
    shards.write_shards(read_table(spark, data_dir, "quotes"), store.root)
    return repairs.repair_shards(store, read_table(spark, data_dir, "instruments"))


def shard_union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the continent shards of each asset class and year, and deduplicate the quotes."""
    return shards.merge_continents(read_table(spark, data_dir, "quotes"))


def quote_corrections_merge(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Upsert this year's loads on top of earlier loads, keeping one row per listing and day."""
    quotes = read_table(spark, data_dir, "quotes")
    loaded_this_year = f"date_loading >= {literal(date(as_of.year, 1, 1))}"
    current_quotes = CurrentQuotes(spark, new_scratch_path(spark, "current"))
    current_quotes.merge(
        quotes.where(f"date_loading IS NULL OR NOT {loaded_this_year}")
    )
    current_quotes.merge(quotes.where(loaded_this_year))
    return current_quotes.read().selectExpr(
        "asset_class",
        "place AS exchange_code",
        "identifiant AS instrument_id",
        "date_cotation AS quote_date",
        "date_loading",
        "cours_cloture_trade",
        "CAST(size(load_dates) AS bigint) AS n_loads",
    )


def versioned_table_publish(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    table_names: Sequence[str] = ("quotes", "instruments", "exchanges", "countries"),
) -> DataFrame:
    """Publish each table under its next available version, and again under a dated version."""
    store = FolderStore(spark, data_dir)
    catalog = VersionedCatalog(
        spark, new_scratch_path(spark, "catalog"), store.table("db_tables")
    )

    def publish(name: str, publish_no: int, version_date: date | None) -> DataFrame:
        version = catalog.publish(store.table(name), name, version_date)
        return catalog.read(version.table_name).selectExpr(
            f"{literal(name)} AS base_name",
            f"{publish_no} AS publish_no",
            f"{version.number}L AS version",
            f"{literal(version.table_name)} AS table_name",
            "count(*) AS n_rows",
        )

    def publish_versions(name: str) -> DataFrame:
        return publish(name, 1, None).union(publish(name, 2, as_of))

    return union_by_name(run_in_parallel(spark, publish_versions, table_names))


def storage_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CREATE TABLE statements for the main tables, and return the inferred column types."""
    table_names = ("instruments", "quotes", "exchanges")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return (
        profiling.profile_tables(tables, new_scratch_path(spark, "statements"))
        .where("kind != 'date'")
        .select("table_name", "column_name", "max_length", "storage_type")
    )


def control_character_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instrument master with control characters removed."""
    return cleaning.remove_control_characters(
        read_table(spark, data_dir, "instruments")
    )


def file_safe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an export file name for each instrument name, and report collisions."""
    return cleaning.build_export_names(
        read_table(spark, data_dir, "instruments"), "libelle"
    )


@contextmanager
def _temp_view(rows: DataFrame) -> Iterator[str]:
    """Register a temp view, dropped on exit. Its unique name avoids shadowing existing tables."""
    view_name = f"feedgauge_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
