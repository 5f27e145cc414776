"""Export quotes to CSV, partitioned by exchange name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.sql import exprs, identifier
from feedgauge.functions.text import sanitize_path_component
from feedgauge.operators.frames import range_partition_evenly
from feedgauge.operators.lookup import lookup_join
from feedgauge.storage.csv_files import csv_writer, read_csv
from feedgauge.storage.filesystem import has_unicode_names
from feedgauge.storage.tables import replacing
from feedgauge.storage.workspace import checkpoint

UNKNOWN_FOLDER = "unknown"

_EXPORT_FOLDER = "quotes_by_exchange"
_FOLDER_KEYS_PATH = "_about/folder_keys"

# File names are limited to 255 bytes, and Spark percent-encodes each of these as three bytes.
_ESCAPED_CHARS_PATTERN = r"[\x01-\x1F\x7F#%\x27=\[\]^{]"
_FOLDER_NAME_BYTES_SQL = f"octet_length('folder=' || regexp_replace(folder_key, r'{_ESCAPED_CHARS_PATTERN}', '%00'))"
_FALLBACK_FOLDER_SQL = (
    r"left(regexp_replace(folder_key, r'\W', '_'), 100) || '-' || sha2(folder_key, 256)"
)


def build_exchange_folders(exchanges: DataFrame) -> DataFrame:
    """Map each ``place`` to a ``folder_key`` and an output ``folder``.

    The key is the exchange's lexicographically smallest name, sanitised for use in a path. The
    folder equals the key, or a prefix of it plus a hash if it would exceed the file name limit.
    """
    return (
        exchanges.where("nom_long != ''")
        .groupBy(F.expr("code_place_vdf AS place"))
        .agg(F.expr(f"{sanitize_path_component('min(nom_long)')} AS folder_key"))
        .selectExpr(
            "*",
            f"IF({_FOLDER_NAME_BYTES_SQL} <= 255, folder_key, {_FALLBACK_FOLDER_SQL}) AS folder",
        )
    )


def export_quotes(
    quotes: DataFrame, exchanges: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir/quotes_by_exchange`` with all quotes, and read the export back.

    The export includes a folder-to-key mapping table. Folder names never depend on the locale:
    this raises if the JVM cannot encode them. A JVM started by ``get_session`` always can.
    """
    spark = quotes.sparkSession
    path = f"{output_dir}/{_EXPORT_FOLDER}"
    folders = checkpoint(build_exchange_folders(exchanges))
    non_ascii_folders = folders.where("octet_length(folder) > length(folder)")
    if not has_unicode_names(spark) and not non_ascii_folders.isEmpty():
        raise RuntimeError(
            "Exchange names beyond ASCII need a UTF-8 locale, such as C.UTF-8"
        )
    export_df = lookup_join(
        quotes, folders.drop("folder_key"), ["place"], "left"
    ).selectExpr(
        *map(identifier, quotes.columns),
        f"coalesce(folder, '{UNKNOWN_FOLDER}') AS folder",
    )
    with replacing(spark, path) as staging_dir:
        csv_writer(range_partition_evenly(export_df, ["folder"])).partitionBy(
            "folder"
        ).save(staging_dir)
        csv_writer(folders.select("folder", "folder_key").distinct()).save(
            f"{staging_dir}/{_FOLDER_KEYS_PATH}"
        )
    return read_csv(spark, path, export_df.schema)


def summarise_export(export_df: DataFrame, output_dir: str) -> DataFrame:
    """Count the exchanges and rows per ``folder_key`` for the export in ``output_dir``."""
    path = f"{output_dir}/{_EXPORT_FOLDER}/{_FOLDER_KEYS_PATH}"
    folder_keys = read_csv(
        export_df.sparkSession, path, "folder string, folder_key string"
    )
    return (
        export_df.groupBy("folder")
        .agg(*exprs("count(DISTINCT place) AS n_exchanges", "count(*) AS n_rows"))
        .join(folder_keys, "folder", "left")
        .selectExpr(
            "coalesce(folder_key, folder) AS folder_key", "n_exchanges", "n_rows"
        )
    )
