"""Select files from a landing zone listing and define their expected layouts.

A *snapshot* is a supplier folder named with a prefix and a date. A *delivery* is a file in a
snapshot's ``csv`` subfolder whose name contains a timestamp or matches a custom ``name_pattern``.
The *latest* is the most recently changed, with ties broken by the greatest name. ``by_name``
orders by name only, which is useful when copying a directory tree has reset its timestamps.
"""

from pyspark.sql import DataFrame

from feedgauge.functions.delimited import try_cast_text
from feedgauge.functions.sql import literal
from feedgauge.sources.landing import Landing

MASTER_PREFIX = "raw_data_permids_"
QUOTE_PREFIX = "raw_data_cours_"

MASTER_LAYOUT = {
    "code_valoren": "int",
    "instrument_type": "int",
    "libelle": "text",
    "nominal": "float",
    "actif": "bool",
    "date_maj": "timestamp",
}
QUOTE_LAYOUT = {
    "asset_class": "text",
    "continent": "text",
    "date_cotation": "date",
    "identifiant": "int",
    "place": "int",
    "cours_cloture_trade": "float",
    "cours_cloture_bid": "float",
    "cours_cloture_ask": "float",
    "reference_nav": "float",
}

TIMESTAMPED_NAME_PATTERN = r"\d{4}(-\d\d){5}"

_IS_SNAPSHOT = r"regexp_like(folder, r'\d{4}-\d\d-\d\d\z')"
_LAST_TIMESTAMP_PATTERN = literal(r"(?s)\A.*(\d{4}-\d\d-\d\d)-(\d\d)-(\d\d)-(\d\d).*")

# SQL expressions that parse folder and file names; null if the date or time is invalid.
SNAPSHOT_DATE = try_cast_text("right(folder, 10)", "date")
DELIVERED_AT = try_cast_text(
    f"regexp_replace(file_name, {_LAST_TIMESTAMP_PATTERN}, '$1 $2:$3:$4')", "timestamp"
)


def is_delivery(name_pattern: str = TIMESTAMPED_NAME_PATTERN) -> str:
    """Return a SQL predicate that checks whether a listed file is a delivery."""
    name_matches = f"regexp_like(file_name, {literal(name_pattern)})"
    return f"{_IS_SNAPSHOT} AND subfolder = 'csv' AND {name_matches}"


def deliveries(
    landing: Landing, prefix: str, name_pattern: str = TIMESTAMPED_NAME_PATTERN
) -> DataFrame:
    return landing.under(prefix).where(is_delivery(name_pattern))


def list_latest_snapshot_files(
    landing: Landing, prefix: str, by_name: bool = False
) -> DataFrame:
    """Return the listing of each supplier's latest snapshot, with an ``is_latest_name`` flag.

    A snapshot that is still empty can be selected as the latest.
    """
    supplier_window = "OVER (PARTITION BY data_path)"
    sort_key = "folder" if by_name else "struct(folder_ctime, folder)"
    return (
        landing.under(prefix)
        .where(_IS_SNAPSHOT)
        .selectExpr(
            "*",
            f"folder = max(folder) {supplier_window} AS is_latest_name",
            f"folder = max_by(folder, {sort_key}) {supplier_window} AS is_newest",
        )
        .where("is_newest")
        .drop("is_newest")
    )


def get_latest_deliveries(
    landing: Landing, prefix: str, by_name: bool = False
) -> DataFrame:
    """Return the latest delivery in each snapshot."""
    return _get_latest_per_folder(deliveries(landing, prefix), by_name)


def get_current_deliveries(
    landing: Landing,
    prefix: str,
    by_name: bool = False,
    name_pattern: str = TIMESTAMPED_NAME_PATTERN,
) -> DataFrame:
    """Return the latest delivery, if any, in each supplier's latest snapshot."""
    listing = list_latest_snapshot_files(landing, prefix, by_name)
    return _get_latest_per_folder(listing.where(is_delivery(name_pattern)), by_name)


def _get_latest_per_folder(files: DataFrame, by_name: bool) -> DataFrame:
    sort_key = "file_name" if by_name else "struct(file_ctime, file_name)"
    recency_rank = f"""row_number() OVER (
        PARTITION BY data_path, folder ORDER BY {sort_key} DESC, file_id DESC)"""
    return files.selectExpr("*", f"{recency_rank} AS age").where("age = 1").drop("age")
