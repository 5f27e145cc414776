"""Refresh the daily counts directly from the landing zone."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from feedgauge.deliveries.master import update_store_master
from feedgauge.deliveries.selection import QUOTE_LAYOUT, QUOTE_PREFIX, deliveries
from feedgauge.functions.dates import daily_window, is_weekday
from feedgauge.functions.sql import exprs
from feedgauge.operators.day_sets import pack_days, unpack_days
from feedgauge.plans.quotes import get_master_classes, priced_quotes
from feedgauge.reports.coverage import compute_daily_counts
from feedgauge.reports.grids import DAILY_GRID
from feedgauge.schemas import ASSET_CLASSES, FEED_KEYS, LISTING_KEYS
from feedgauge.session import run_in_parallel
from feedgauge.sources.delimited import LINE_COLUMNS, layout_status_sql
from feedgauge.sources.landing import LOCATION_COLUMNS, Landing
from feedgauge.sources.stores import FolderStore
from feedgauge.storage.tables import replace_table
from feedgauge.storage.workspace import checkpoint, stash

_GRID = replace(DAILY_GRID, row_keys=["exchange_code"])


def refresh_report(
    quotes: DataFrame,
    instruments: DataFrame,
    landing: Landing,
    as_of: date,
    output_dir: str,
) -> DataFrame:
    """Return daily counts without (``n_before``) and with (``n_after``) the delivered quotes.

    Writes ``refreshed_{class}_{date}.csv`` with the new counts, and the tables ``refused_files``
    and ``quarantined_lines``. The store is not modified, so reruns are idempotent.
    """
    spark = quotes.sparkSession
    files = landing.open(deliveries(landing, QUOTE_PREFIX))
    lines = stash(files.checked(QUOTE_LAYOUT))

    rejected_files = files.tagged(
        f"{layout_status_sql(QUOTE_LAYOUT)} AS verdict"
    ).where("verdict != 'ok'")
    rejects = {
        "refused_files": rejected_files.files.select(
            "file_id", *LOCATION_COLUMNS, "verdict"
        ),
        "quarantined_lines": lines.where("fault IS NOT NULL").select(
            *LINE_COLUMNS, "fault"
        ),
    }
    run_in_parallel(
        spark, lambda name: replace_table(rejects[name], output_dir, name), rejects
    )

    all_quotes = quotes.selectExpr("*", "true AS stored").unionByName(
        lines.where("fault IS NULL").selectExpr(*QUOTE_LAYOUT, "false AS stored"),
        allowMissingColumns=True,
    )
    counts = compute_daily_counts(
        all_quotes, instruments, daily_window(as_of), n_before="stored"
    )
    counts = checkpoint(counts)

    def write_grid(asset_class: str) -> None:
        path = f"{output_dir}/refreshed_{asset_class}_{as_of}.csv"
        _GRID.write(counts.where(f"asset_class = '{asset_class}'"), path)

    run_in_parallel(spark, write_grid, ASSET_CLASSES)
    return counts.selectExpr(
        *FEED_KEYS, "quote_date", "n_before", "n_instruments AS n_after"
    )


def refresh_master(store: FolderStore, landing: Landing, as_of: date) -> DataFrame:
    """Update the store's master from the deliveries and return the impact on the daily counts.

    Each row has ``n_before`` and ``n_after``, with the change split into ``n_gained``/``n_lost``.
    """
    classes_before = stash(get_master_classes(store.lookup_table("instruments")))
    update_store_master(store, landing)
    classes_after = get_master_classes(store.lookup_table("instruments"))
    membership = (
        classes_before.selectExpr("*", "false AS is_after")
        .union(classes_after.selectExpr("*", "true"))
        .groupBy("asset_class", "instrument_id")
        .agg(*exprs("bool_or(NOT is_after) AS counted", "bool_or(is_after) AS counts"))
    )
    period = daily_window(as_of)
    quotes = priced_quotes(store.shards(ASSET_CLASSES, period.years()), period)
    day_bitmaps = pack_days(quotes.where(is_weekday("quote_date")), LISTING_KEYS)
    return (
        unpack_days(day_bitmaps.join(membership, ["asset_class", "instrument_id"]))
        .groupBy(*FEED_KEYS, "quote_date")
        .agg(
            *exprs(
                "count_if(counted) AS n_before",
                "count_if(counts) AS n_after",
                "count_if(counts AND NOT counted) AS n_gained",
                "count_if(counted AND NOT counts) AS n_lost",
            )
        )
    )
