"""Scheduled daily and monthly jobs that read the store and write CSV reports."""

from collections.abc import Callable, Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.dates import daily_window, monthly_window
from feedgauge.functions.sql import literal
from feedgauge.operators.frames import union_by_name
from feedgauge.reports.coverage import (
    MONTHLY_SHARD_CLASSES,
    join_regions,
    compute_daily_counts,
    join_exchange_labels,
    compute_monthly_counts,
)
from feedgauge.reports.grids import DAILY_GRID, EXCHANGE_LABEL_COLUMNS, MONTHLY_GRID
from feedgauge.runlogs.writer import RunLog
from feedgauge.schemas import ASSET_CLASSES, validate_asset_classes
from feedgauge.session import run_in_parallel
from feedgauge.sources.regions import REGIONS
from feedgauge.sources.stores import Store
from feedgauge.storage.tables import get_partition_values
from feedgauge.storage.workspace import checkpoint

REGIONAL_CLASS = "actions"


class ReportFailed(RuntimeError):
    """Reports failed for some classes, mapped to errors in ``failures``. The rest were written."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(
            "; ".join(
                f"{asset_class}: {error}" for asset_class, error in failures.items()
            )
        )
        self.failures = failures


def run_daily_report(
    store: Store,
    as_of: date,
    output_dir: str,
    classes: Sequence[str] = ASSET_CLASSES,
    regions: DataFrame | None = None,
    current_year_only: bool = False,
) -> DataFrame:
    """Write the exchange-by-weekday grids for the last 15 days and return their counts.

    Equities get one ``actions_{region}_{date}.csv`` per region, defaulting to the store's
    ``report_regions``; indices and funds get one worldwide ``{class}_{date}.csv`` each. In early
    January the previous year's shards are also read, unless ``current_year_only`` is set.
    """
    classes = validate_asset_classes(classes)
    period = daily_window(as_of)
    years = [as_of.year] if current_year_only else period.years()

    def write_class_report(asset_class: str) -> DataFrame:
        instruments, exchanges, countries = _load_lookup_tables(store)
        quotes = store.shards([asset_class], years)
        counts = compute_daily_counts(quotes, instruments, period, [asset_class])
        coverage = join_exchange_labels(counts, exchanges, countries)
        if asset_class == REGIONAL_CLASS:
            region_mapping = (
                store.lookup_table("report_regions") if regions is None else regions
            )
            return _write_regional_reports(coverage, region_mapping, as_of, output_dir)
        coverage = checkpoint(coverage.withColumn("region", F.lit("world")))
        DAILY_GRID.write(coverage, f"{output_dir}/{asset_class}_{as_of}.csv")
        return coverage

    coverage = _run_class_reports(
        store.spark, "daily_report", output_dir, classes, write_class_report
    )
    return coverage.select(
        "asset_class", "region", *EXCHANGE_LABEL_COLUMNS, "quote_date", "n_instruments"
    )


def run_monthly_report(
    store: Store, as_of: date, output_dir: str, classes: Sequence[str] = ASSET_CLASSES
) -> DataFrame:
    """Write the exchange-by-month grids for the last 365 days and return their counts.

    Each asset class gets a semicolon-separated ``monthly_coverage_{class}_{date}.csv``.
    """
    classes = validate_asset_classes(classes)
    period = monthly_window(as_of)

    def write_class_report(asset_class: str) -> DataFrame:
        instruments, exchanges, countries = _load_lookup_tables(store)
        quotes = store.shards(MONTHLY_SHARD_CLASSES[asset_class], period.years())
        counts = compute_monthly_counts(quotes, instruments, period, asset_class)
        coverage = checkpoint(join_exchange_labels(counts, exchanges, countries))
        MONTHLY_GRID.write(
            coverage, f"{output_dir}/monthly_coverage_{asset_class}_{as_of}.csv"
        )
        return coverage

    coverage = _run_class_reports(
        store.spark, "monthly_report", output_dir, classes, write_class_report
    )
    return coverage.select(
        "asset_class", *EXCHANGE_LABEL_COLUMNS, "month", "n_instruments"
    )


def _load_lookup_tables(store: Store) -> list[DataFrame]:
    return run_in_parallel(
        store.spark, store.lookup_table, ["instruments", "exchanges", "countries"]
    )


def _write_regional_reports(
    coverage: DataFrame, regions: DataFrame, as_of: date, output_dir: str
) -> DataFrame:
    coverage = checkpoint(join_regions(coverage, regions))

    def write_region_report(region: str) -> None:
        path = f"{output_dir}/{REGIONAL_CLASS}_{quote(region, safe='')}_{as_of}.csv"
        DAILY_GRID.write(coverage.where(f"region = {literal(region)}"), path)

    run_in_parallel(
        coverage.sparkSession,
        write_region_report,
        {*REGIONS, *get_partition_values(regions, "region")},
    )
    return coverage


def _run_class_reports(
    spark: SparkSession,
    script: str,
    output_dir: str,
    classes: Sequence[str],
    write_class_report: Callable[[str], DataFrame],
) -> DataFrame:
    """Run each asset class as a separate job, so a bad shard fails only that class's report."""
    failures: dict[str, Exception] = {}
    with RunLog(spark, output_dir, script) as log:

        def try_write_report(asset_class: str) -> DataFrame | None:
            try:
                with log.stage(asset_class):
                    return write_class_report(asset_class)
            except Exception as error:
                failures[asset_class] = error
                return None

        results = run_in_parallel(spark, try_write_report, classes)
        if failures:
            raise ReportFailed(failures) from next(iter(failures.values()))
    return union_by_name(results)
