"""Table schemas for the market-data store and constants shared by all jobs."""

from collections.abc import Iterable, Mapping

from feedgauge.functions.sql import identifier

# The instrument-master type code of each asset class: equities, indices and funds.
INSTRUMENT_TYPES = {"actions": 2, "indices": 7, "fonds": 3}
ASSET_CLASSES = tuple(INSTRUMENT_TYPES)
CONTINENTS = ("europe", "asie", "amerique", "afrique")

SHARD_KEYS = ("asset_class", "continent", "shard_year")
FEED_KEYS = ("asset_class", "exchange_code")
LISTING_KEYS = (*FEED_KEYS, "instrument_id")

# Quote price columns. Names match the suppliers' spelling exactly.
CORE_PRICES = (
    "cours_ouverture_trade",
    "cours_cloture_trade",
    "cours_plus_haut_trade",
    "cours_plus_bas_trade",
    "cours_cloture_mid",
)
CLOSING_PAIR = ("cours_cloture_bid", "cours_cloture_ask")
BEST_PAIR = ("best_bid", "best_ask")
OFFICIAL_OPEN = ("cours_ouverture_official",)
FUND_FIELDS = (
    "cours_plus_haut_nav",
    "cours_plus_bas_nav",
    "valeur_fonds_issue",
    "valeur_fonds_rp",
    "reference_nav",
    "provider_assets",
    "provider_oustanding_shares",
)
PRICE_FIELDS = (*CORE_PRICES, *CLOSING_PAIR, *BEST_PAIR, *OFFICIAL_OPEN, *FUND_FIELDS)

TABLES: dict[str, dict[str, str]] = {
    "quotes": {
        "asset_class": "string",
        "continent": "string",
        "shard_year": "int",
        "date_cotation": "date",
        "identifiant": "bigint",
        "place": "bigint",
        **dict.fromkeys(PRICE_FIELDS, "double"),
        "date_loading": "date",
    },
    "instruments": {
        "code_valoren": "bigint",
        "instrument_type": "int",
        "libelle": "string",
        "nominal": "double",
        "actif": "boolean",
        "date_maj": "timestamp_ntz",
    },
    "exchanges": {
        "code_place_vdf": "bigint",
        "domicile": "bigint",
        "nom_long": "string",
    },
    "countries": {
        "code_vdf_num_pays": "bigint",
        "libelle_code_vdf_num_pays_en": "string",
    },
    "report_regions": {"region": "string", "country": "string"},
    "delivery_files": {
        "file_id": "bigint",
        "data_path": "string",
        "folder": "string",
        "subfolder": "string",
        "file_name": "string",
        "folder_ctime": "timestamp_ntz",
        "file_ctime": "timestamp_ntz",
        "sep": "string",
        "header": "string",
    },
    "delivery_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "log_files": {"log_id": "bigint", "log_path": "string"},
    "run_logs": {"log_id": "bigint", "line_no": "bigint", "line": "string"},
    "db_tables": {"table_name": "string"},
    "job_schedules": {
        "schedule_id": "bigint",
        "site": "string",
        "script": "string",
        "weekmask": "string",
        "month_day": "int",
        "valid_from": "date",
        "valid_to": "date",
        "due_minute": "int",
        "grace_minutes": "int",
    },
    "scheduled_logs": {"log_id": "bigint", "log_path": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def validate_asset_classes(asset_classes: Iterable[str]) -> tuple[str, ...]:
    """Return the deduplicated asset classes, raising if none are given or any is unknown."""
    requested = tuple(dict.fromkeys(asset_classes))
    if not requested or not set(requested) <= set(ASSET_CLASSES):
        raise ValueError(
            f"Expected one or more of {list(ASSET_CLASSES)}, got {list(requested)}"
        )
    return requested


def validate_table_name(name: str) -> str:
    """Return ``name`` if Spark can read a table directory with that name, otherwise raise."""
    if not name.strip() or "/" in name or name.startswith(("_", ".")):
        raise ValueError(f"{name!r} cannot name a table")
    return name
