"""Instrument master upserts, snapshot diffs and type history, built from master deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.deliveries.checks import validate_schema
from feedgauge.deliveries.selection import (
    MASTER_LAYOUT,
    MASTER_PREFIX,
    SNAPSHOT_DATE,
    get_current_deliveries,
    deliveries,
    get_latest_deliveries,
)
from feedgauge.functions.sql import all_present, exprs, identifier
from feedgauge.operators.lookup import lookup_join
from feedgauge.session import run_in_parallel
from feedgauge.sources.delimited import LINE_COLUMNS
from feedgauge.sources.landing import Landing
from feedgauge.sources.stores import FolderStore
from feedgauge.storage.tables import replace_table
from feedgauge.storage.versions import VersionedCatalog
from feedgauge.storage.workspace import Saver, scratch

_ATTRIBUTES = ("instrument_type", "libelle", "nominal", "actif")
_QUARANTINE_TABLE = "instruments_quarantine"


def merge_master(instruments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest record per code, with its ``action``: inserted, updated or kept.

    Stored and delivered records are deduplicated in one aggregation by latest ``date_maj``. Ties
    prefer the stored row over a delivered one, then a later line over an earlier one.
    """
    validate_schema(instruments, MASTER_LAYOUT)
    versions = instruments.selectExpr(*MASTER_LAYOUT, "true AS stored").unionByName(
        updates.selectExpr(*MASTER_LAYOUT, "false AS stored", "file_id", "line_no"),
        allowMissingColumns=True,
    )
    precedence = f"struct(date_maj, stored, file_id, line_no, {', '.join(_ATTRIBUTES)})"
    return (
        versions.where("code_valoren IS NOT NULL")
        .groupBy("code_valoren")
        .agg(*exprs(f"max({precedence}) AS winner", "bool_or(stored) AS known"))
        .selectExpr(
            "code_valoren",
            *(f"winner.{name}" for name in (*_ATTRIBUTES, "date_maj")),
            "IF(winner.stored, 'kept', IF(known, 'updated', 'inserted')) AS action",
        )
    )


def upsert_master(
    instruments: DataFrame, landing: Landing, catalog: VersionedCatalog
) -> DataFrame:
    """Upsert all master deliveries into the master, then publish and return the new version.

    Invalid lines and lines with a null code are published separately as ``instruments_quarantine``.
    """
    spark = instruments.sparkSession
    with scratch(spark) as save:
        valid, rejected = _read_master_deliveries(landing, save)
        tables = {
            "instruments": merge_master(instruments, valid),
            _QUARANTINE_TABLE: rejected,
        }
        master, _ = run_in_parallel(
            spark, lambda name: catalog.publish(tables[name], name), tables
        )
    return catalog.read(master.table_name)


def update_store_master(store: FolderStore, landing: Landing) -> None:
    """Upsert all master deliveries into the store's ``instruments`` table, which the reports read.

    The old master is replaced only once the new one is fully written. Columns outside the delivery
    layout keep the values from each code's latest stored row. Invalid lines and lines with a null
    code are written to ``instruments_quarantine``.
    """
    stored = store.as_stored("instruments")
    extra_columns = [
        identifier(name) for name in stored.columns if name not in MASTER_LAYOUT
    ]
    with scratch(store.spark) as save:
        valid, rejected = _read_master_deliveries(landing, save)
        merged = merge_master(stored, valid).drop("action")
        if extra_columns:
            latest = F.expr(
                f"max(struct(date_maj, {', '.join(extra_columns)})) AS kept"
            )
            extra_values = (
                stored.groupBy("code_valoren")
                .agg(latest)
                .select("code_valoren", "kept.*")
            )
            merged = merged.join(extra_values.drop("date_maj"), "code_valoren", "left")
        replace_table(rejected, store.root, _QUARANTINE_TABLE)
        store.replace("instruments", merged)


def _read_master_deliveries(
    landing: Landing, save: Saver
) -> tuple[DataFrame, DataFrame]:
    """Split all master deliveries into valid lines and rejected lines with their ``fault``."""
    files = landing.open(deliveries(landing, MASTER_PREFIX), save)
    reject_reason = F.expr(
        "coalesce(fault, IF(code_valoren IS NULL, 'null_code', NULL))"
    )
    lines = files.checked(MASTER_LAYOUT).withColumn("fault", reject_reason)
    return lines.where("fault IS NULL"), lines.where("fault IS NOT NULL").select(
        *LINE_COLUMNS, "fault"
    )


def diff_snapshots(landing: Landing) -> DataFrame:
    """Return codes added, removed, retyped or modified between a supplier's consecutive snapshots.

    Each snapshot is read from its latest delivery and skipped if that does not match the layout.
    """
    supplier_window = "OVER (PARTITION BY data_path ORDER BY folder)"
    snapshots = (
        landing.open(get_latest_deliveries(landing, MASTER_PREFIX))
        .having(MASTER_LAYOUT)
        .tagged(
            f"lag(folder) {supplier_window} AS previous_folder",
            f"IF(lag(folder) {supplier_window} IS NULL, NULL, file_id) AS new_in",
            f"lead(file_id) {supplier_window} AS old_in",
        )
    )
    # Each line is the new record in its own snapshot's diff and the old record in the next diff.
    record = f"struct({', '.join(_ATTRIBUTES)})"
    changed_records = (
        snapshots.valid(MASTER_LAYOUT, carry=["old_in", "new_in"])
        .selectExpr("*", "explode(array(old_in, new_in)) AS comparison")
        .where(all_present("comparison", "code_valoren"))
        .groupBy("code_valoren", "comparison")
        .agg(
            *exprs(
                f"max_by({record}, IF(comparison = file_id, NULL, line_no)) AS old",
                f"max_by({record}, IF(comparison = file_id, line_no, NULL)) AS new",
            )
        )
        .where("NOT old <=> new")
    )
    snapshot_metadata = snapshots.files.selectExpr(
        "file_id AS comparison", "data_path", "folder", "previous_folder"
    )
    return lookup_join(changed_records, snapshot_metadata, ["comparison"]).selectExpr(
        "data_path",
        "folder",
        "previous_folder",
        "code_valoren",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN old.instrument_type <=> new.instrument_type THEN 'modified'
            ELSE 'retyped' END AS change""",
        "old.instrument_type AS old_type",
        "new.instrument_type AS new_type",
    )


def build_type_history(landing: Landing) -> DataFrame:
    """Build an SCD Type 2 history of each code's instrument type, based on snapshot dates."""
    files = landing.open(deliveries(landing, MASTER_PREFIX))
    observations = (
        files.tagged(f"{SNAPSHOT_DATE} AS day")
        .valid(MASTER_LAYOUT, carry=["day", "file_ctime"])
        .where(all_present("day", "code_valoren", "instrument_type"))
        .groupBy("code_valoren", "day")
        .agg(
            F.expr(
                "max_by(instrument_type, struct(file_ctime, file_id, line_no)) AS type"
            )
        )
    )
    code_window = "OVER (PARTITION BY code_valoren ORDER BY day)"
    return (
        observations.selectExpr(
            "*",
            f"NOT type <=> lag(type) {code_window} AS changed",
            f"count(*) {code_window} AS position",
            "count(*) OVER (PARTITION BY code_valoren) AS n_days",
        )
        .where("changed")
        .selectExpr(
            "code_valoren",
            "day AS valid_from",
            f"lead(day) {code_window} AS valid_to",
            "type AS instrument_type",
            f"coalesce(lead(position) {code_window}, n_days + 1) - position AS n_observed",
        )
    )


def find_supplier_conflicts(landing: Landing) -> DataFrame:
    """Return conflicting values across current masters, one row per code, attribute and supplier.

    Values come from the code's last valid line in each supplier's current delivery, ignoring nulls.
    ``n_asked`` counts the suppliers with any value and ``n_suppliers`` those with this value.
    """
    files = landing.open(get_current_deliveries(landing, MASTER_PREFIX))
    attributes = ["instrument_type", "libelle", "actif"]
    return (
        files.valid(MASTER_LAYOUT, carry=["data_path"])
        .where("code_valoren IS NOT NULL")
        .groupBy("code_valoren", "data_path")
        .agg(
            *exprs(
                *(
                    f"CAST(max_by({name}, line_no) AS string) AS {name}"
                    for name in attributes
                )
            )
        )
        .unpivot(["data_path", "code_valoren"], attributes, "attribute", "value")
        .where("value IS NOT NULL")
        .selectExpr(
            *("code_valoren", "attribute", "value", "data_path"),
            "count(*) OVER (PARTITION BY code_valoren, attribute) AS n_asked",
            "count(*) OVER (PARTITION BY code_valoren, attribute, value) AS n_suppliers",
        )
        .where("n_suppliers < n_asked")
    )
