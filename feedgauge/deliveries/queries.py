"""Delivery jobs that run on the landing zone tables of the Parquet store in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import DELIVERY_DATE, REPORT_DATE
from feedgauge.deliveries import checks, inference, master
from feedgauge.deliveries.reconciliation import reconcile
from feedgauge.deliveries.refresh import refresh_master, refresh_report
from feedgauge.deliveries.selection import MASTER_LAYOUT, MASTER_PREFIX
from feedgauge.functions.dates import daily_window
from feedgauge.reports.history import count_by_point_in_time_type
from feedgauge.sources.landing import TableLanding
from feedgauge.sources.stores import FolderStore, read_table, read_tables
from feedgauge.storage.tables import replace_table
from feedgauge.storage.versions import VersionedCatalog
from feedgauge.storage.workspace import new_scratch_path


def delimited_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every readable file from all of its values."""
    landing = _read_landing(spark, data_dir)
    return inference.infer_types(landing.open(landing.listing))


def delivery_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each master file for the expected columns and report lines that do not match them."""
    landing = _read_landing(spark, data_dir)
    files = landing.open(landing.under(MASTER_PREFIX))
    return checks.check_layouts(files, MASTER_LAYOUT)


def delivery_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column type mismatches in each master file, including the first occurrence."""
    landing = _read_landing(spark, data_dir)
    files = landing.open(landing.under(MASTER_PREFIX))
    return checks.check_types(files, MASTER_LAYOUT)


def instrument_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master with all delivered changes applied and stale deliveries ignored."""
    merged = master.upsert_master(
        read_table(spark, data_dir, "instruments"),
        _read_landing(spark, data_dir),
        VersionedCatalog(spark, new_scratch_path(spark, "catalog")),
    )
    return merged.select(
        "code_valoren", "action", "instrument_type", "libelle", "date_maj"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between each supplier's consecutive master snapshots."""
    return master.diff_snapshots(_read_landing(spark, data_dir))


def instrument_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the instrument type history table for point-in-time reporting."""
    history = master.build_type_history(_read_landing(spark, data_dir))
    return replace_table(
        history, new_scratch_path(spark, "history"), "instrument_type_history"
    )


def point_in_time_coverage(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare daily counts by point-in-time instrument type with those from the current master."""
    quotes, instruments = read_tables(spark, data_dir, "quotes", "instruments")
    history = master.build_type_history(_read_landing(spark, data_dir))
    return count_by_point_in_time_type(
        quotes, instruments, history, daily_window(as_of)
    )


def supplier_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments whose type, name or active flag differs between the suppliers' masters."""
    return master.find_supplier_conflicts(_read_landing(spark, data_dir))


def report_refresh_from_deliveries(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_DATE
) -> DataFrame:
    """Return daily counts before and after the new quote deliveries, and write refreshed grids."""
    quotes, instruments = read_tables(spark, data_dir, "quotes", "instruments")
    landing = _read_landing(spark, data_dir)
    return refresh_report(
        quotes, instruments, landing, as_of, new_scratch_path(spark, "refresh")
    )


def master_update_impact(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Update a scratch copy of the master and return each daily count's gains and losses."""
    source = FolderStore(spark, data_dir)
    root = new_scratch_path(spark, "store")
    replace_table(source.as_stored("instruments"), root, "instruments")
    store = FolderStore(spark, root, elsewhere={"quotes": source.path("quotes")})
    return refresh_master(store, _read_landing(spark, data_dir), as_of)


def delivery_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered quote exists in the store with matching prices."""
    return reconcile(
        _read_landing(spark, data_dir), read_table(spark, data_dir, "quotes")
    )


def _read_landing(spark: SparkSession, data_dir: str) -> TableLanding:
    return TableLanding(
        *read_tables(spark, data_dir, "delivery_files", "delivery_lines")
    )
