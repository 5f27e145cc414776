"""Point-in-time daily counts, reconstructed from load dates and instrument type history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import (
    DAILY_WINDOW_DAYS,
    Period,
    daily_window,
    is_weekday,
)
from feedgauge.functions.sql import exprs, is_in, map_column_values
from feedgauge.operators.day_sets import (
    count_by_day,
    keep_min_value_per_day,
    pack_days,
    unpack_days,
)
from feedgauge.plans.quotes import (
    get_master_classes,
    filter_by_master_type,
    priced_quotes,
)
from feedgauge.schemas import FEED_KEYS, INSTRUMENT_TYPES, LISTING_KEYS
from feedgauge.storage.filesystem import FileSystem
from feedgauge.storage.tables import Partitioning, read_or_empty, replace_partitions

_PAST_COUNTS_SCHEMA = (
    "asset_class string, exchange_code bigint, quote_date date, n_instruments bigint"
)


def find_restatements(quotes: DataFrame) -> DataFrame:
    """Find daily counts that increased after the next day's report, and when each became final."""
    counts_by_delay = count_by_day(
        _compute_first_load_delays(priced_quotes(quotes)), [*FEED_KEYS, "delay"]
    )
    return (
        counts_by_delay.groupBy(*FEED_KEYS, "quote_date")
        .agg(
            *exprs(
                "sum(IF(delay <= 1, n_instruments, 0)) AS n_next_day",
                "sum(n_instruments) AS n_final",
                "date_add(quote_date, max(delay)) AS final_on",
            )
        )
        .where("n_final > n_next_day")
    )


def compute_counts_as_of(
    quotes: DataFrame, instruments: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Compute the daily counts for each report date, using only quotes loaded by that date.

    Quotes are scanned once for all dates. Only the aggregated counts of newly loaded instruments
    are exploded across the report dates on which they were available.
    """
    scan_period = Period(daily_window(min(report_dates)).start, max(report_dates))
    load_delays = _compute_first_load_delays(
        priced_quotes(quotes, scan_period).where(is_weekday("quote_date"))
    )
    loads_in_window = filter_by_master_type(
        load_delays.where(f"delay <= {DAILY_WINDOW_DAYS}"), instruments
    )
    return (
        count_by_day(loads_in_window, [*FEED_KEYS, "delay"])
        .selectExpr("*", f"explode(sequence(delay, {DAILY_WINDOW_DAYS})) AS age")
        .selectExpr("*", "date_add(quote_date, age) AS report_date")
        .where(is_in("report_date", report_dates))
        .groupBy("report_date", *FEED_KEYS, "quote_date")
        .agg(F.expr("sum(n_instruments) AS n_instruments"))
    )


def backfill(
    quotes: DataFrame, instruments: DataFrame, period: Period, path: str
) -> DataFrame:
    """Backfill the daily counts for every weekday in the period and return them.

    Each report date is one atomically written partition, so a rerun computes only the missing
    dates. Use ``rebuild_report_dates`` to overwrite existing partitions.
    """
    spark = quotes.sparkSession
    existing_partitions = {
        entry.name for entry in FileSystem(spark, path).children(path)
    }
    missing_dates = [
        day
        for day in period.weekdays()
        if f"report_date={day}" not in existing_partitions
    ]
    if missing_dates:
        rebuild_report_dates(quotes, instruments, missing_dates, path)
    table = read_or_empty(spark, path, f"{_PAST_COUNTS_SCHEMA}, report_date date")
    return table.where(period.contains("report_date")).selectExpr(
        "report_date", "* EXCEPT (report_date)"
    )


def rebuild_report_dates(
    quotes: DataFrame, instruments: DataFrame, report_dates: Sequence[date], path: str
) -> None:
    """Overwrite only the backfill table partitions for the given report dates."""
    counts = compute_counts_as_of(quotes, instruments, report_dates)
    replace_partitions(counts, path, Partitioning(["report_date"]))


def count_by_point_in_time_type(
    quotes: DataFrame, instruments: DataFrame, type_history: DataFrame, period: Period
) -> DataFrame:
    """Compute daily counts by current (``n_by_master``) and point-in-time (``n_by_history``) type.

    Both use the current master type if an instrument has no history or the date precedes it.
    """
    join_keys = ["asset_class", "instrument_id"]
    master_classes = get_master_classes(instruments).selectExpr(
        "*", "true AS by_master"
    )
    # An instrument has at most one period per snapshot date.
    type_periods = type_history.groupBy(F.expr("code_valoren AS instrument_id")).agg(
        F.expr("collect_list(struct(valid_from, instrument_type)) AS periods")
    )
    effective_period = (
        "array_max(filter(periods, period -> period.valid_from <= quote_date))"
    )
    matches_history = f"{effective_period}.instrument_type = {map_column_values('asset_class', INSTRUMENT_TYPES)}"
    day_sets = pack_days(
        priced_quotes(quotes, period).where(is_weekday("quote_date")), LISTING_KEYS
    )
    return (
        unpack_days(
            day_sets.join(master_classes, join_keys, "left").join(
                type_periods, "instrument_id", "left"
            )
        )
        .groupBy(*FEED_KEYS, "quote_date")
        .agg(
            *exprs(
                "count_if(by_master) AS n_by_master",
                f"count_if(coalesce({matches_history}, by_master)) AS n_by_history",
            )
        )
        .where("n_by_master + n_by_history > 0")
    )


def _compute_first_load_delays(quotes: DataFrame) -> DataFrame:
    """Build day sets per listing and ``delay``, the days from quote date to first load."""
    quotes_with_delay = quotes.selectExpr(
        "*", "greatest(datediff(date_loading, quote_date), 0) AS delay"
    )
    return keep_min_value_per_day(
        pack_days(quotes_with_delay, [*LISTING_KEYS, "delay"]), LISTING_KEYS, "delay"
    )
