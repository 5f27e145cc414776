"""Report queries on the Parquet store in ``data_dir``. Output goes to a new shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import REPORT_DATE
from feedgauge.functions.dates import Period, daily_window, monthly_window
from feedgauge.reports import breakdowns, history, sketches
from feedgauge.reports.coverage import compute_daily_counts
from feedgauge.reports.grids import DAILY_GRID, EXCHANGE_LABEL_COLUMNS, MONTHLY_GRID
from feedgauge.reports.incremental import MonthlyCoverageTable
from feedgauge.reports.jobs import run_daily_report, run_monthly_report
from feedgauge.schemas import ASSET_CLASSES
from feedgauge.sources.stores import FolderStore, read_table, read_tables
from feedgauge.storage.workspace import new_scratch_path


def daily_coverage_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the daily job for all classes, write six grids and a run log, and return the counts."""
    return run_daily_report(
        FolderStore(spark, data_dir), as_of, new_scratch_path(spark, "daily")
    )


def daily_equity_region_grids(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the regional equity reports and return numbered exchange-by-weekday grids."""
    store = FolderStore(spark, data_dir)
    coverage = run_daily_report(
        store, as_of, new_scratch_path(spark, "daily"), ["actions"]
    )
    return DAILY_GRID.numbered(coverage, _build_weekday_headers(as_of), sheet="region")


def daily_worldwide_grids(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the daily index and fund reports and return numbered exchange-by-weekday grids."""
    store = FolderStore(spark, data_dir)
    coverage = run_daily_report(
        store, as_of, new_scratch_path(spark, "daily"), ["indices", "fonds"]
    )
    return DAILY_GRID.numbered(
        coverage, _build_weekday_headers(as_of), sheet="asset_class"
    )


def monthly_coverage_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the monthly job, write a grid per asset class and a run log, and return the counts."""
    coverage = run_monthly_report(
        FolderStore(spark, data_dir), as_of, new_scratch_path(spark, "monthly")
    )
    return coverage.selectExpr(
        "asset_class",
        *EXCHANGE_LABEL_COLUMNS,
        "year(month) AS year",
        "month(month) AS month",
        "n_instruments",
    )


def monthly_index_grid(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the monthly index report and show it, with the indices stored among equities."""
    store = FolderStore(spark, data_dir)
    coverage = run_monthly_report(
        store, as_of, new_scratch_path(spark, "monthly"), ["indices"]
    )
    month_headers = {
        month: f"m{month:%Y_%m}" for month in monthly_window(as_of).months()
    }
    return MONTHLY_GRID.numbered(coverage, month_headers, sheet="asset_class").drop(
        "asset_class"
    )


def daily_coverage_year_end(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 8)
) -> DataFrame:
    """Compare daily counts across a year boundary with counts from current-year shards only."""
    store = FolderStore(spark, data_dir)
    period = daily_window(as_of)
    quotes = store.shards(ASSET_CLASSES, period.years())
    return compute_daily_counts(
        quotes,
        store.table("instruments"),
        period,
        n_current_year=f"shard_year = {as_of.year}",
    )


def daily_report_backfill(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Backfill point-in-time daily counts for every weekday in the quarter to date."""
    quarter_to_date = Period(
        date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1), as_of
    )
    quotes, instruments = read_tables(spark, data_dir, "quotes", "instruments")
    return history.backfill(
        quotes, instruments, quarter_to_date, new_scratch_path(spark, "backfill")
    )


def coverage_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily counts that late-arriving data increased after the next day's report."""
    return history.find_restatements(read_table(spark, data_dir, "quotes"))


def monthly_coverage_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly coverage table incrementally, one load quarter at a time, and return it."""
    table = MonthlyCoverageTable(spark, new_scratch_path(spark, "monthly-table"))
    table.catch_up(read_table(spark, data_dir, "quotes"))
    return table.read()


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly coverage by country, region and world, with distinct counts at each level."""
    tables = read_tables(
        spark, data_dir, "quotes", "exchanges", "countries", "report_regions"
    )
    return breakdowns.build_geographic_rollup(*tables)


def equities_outside_regions(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count equities excluded from the daily reports because their country maps to no region."""
    period = daily_window(as_of)
    quotes = FolderStore(spark, data_dir).shards(["actions"], period.years())
    lookups = read_tables(
        spark, data_dir, "instruments", "exchanges", "countries", "report_regions"
    )
    return breakdowns.count_outside_regions(quotes, *lookups, period)


def daily_monthly_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Reconcile monthly counts with the daily rules: weekends, best pairs or misfiled indices."""
    quotes, instruments = read_tables(spark, data_dir, "quotes", "instruments")
    return breakdowns.count_monthly_by_reason(
        quotes, instruments, monthly_window(as_of)
    )


def periodic_calendar_coverage(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute coverage on daily to yearly calendar dates, such as each business month end."""
    return breakdowns.count_on_calendar_dates(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )


def approx_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate weekly to yearly coverage from the sketches alone."""
    table = sketches.SketchTable(spark, new_scratch_path(spark, "sketches"))
    table.add(read_table(spark, data_dir, "quotes"))
    return sketches.estimate_calendar_periods(table.read())


def _build_weekday_headers(as_of: date) -> dict[date, str]:
    return {day: f"d{day:%Y_%m_%d}" for day in daily_window(as_of).weekdays()}
