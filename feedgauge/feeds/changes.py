"""Detect feed appearances, disappearances, outages, coverage drops and level shifts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import (
    Period,
    is_weekday,
    next_weekday,
    previous_weekday,
    weekday_number,
)
from feedgauge.functions.sql import literal, partition_by
from feedgauge.functions.statistics import median_of_sorted
from feedgauge.plans.quotes import (
    count_instruments_by_feed,
    build_feed_series,
    get_listing_months,
    priced_quotes,
)
from feedgauge.schemas import FEED_KEYS

_BY_FEED = partition_by(FEED_KEYS)


def detect_presence_changes(quotes: DataFrame, period: Period) -> DataFrame:
    """Return the months a feed appeared, returned or disappeared, excluding the period's first."""
    months = period.months()
    appearance_event = """struct(month, IF(previous IS NULL, 'appeared', 'returned') AS event,
        0L AS n_before, n AS n_instruments)"""
    disappearance_event = """struct(add_months(month, 1) AS month, 'disappeared' AS event,
        n AS n_before, 0L AS n_instruments)"""
    return (
        get_listing_months(priced_quotes(quotes, period))
        .groupBy(*FEED_KEYS, "month")
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "*",
            f"lag(month) OVER ({_BY_FEED} ORDER BY month) AS previous",
            f"lead(month) OVER ({_BY_FEED} ORDER BY month) AS next",
        )
        .selectExpr(
            *FEED_KEYS,
            f"""inline(array(
                IF(previous <=> add_months(month, -1), NULL, {appearance_event}),
                IF(next <=> add_months(month, 1), NULL, {disappearance_event})))""",
        )
        .where(f"month > {literal(months[0])} AND month <= {literal(months[-1])}")
    )


def find_outage_periods(quotes: DataFrame, period: Period) -> DataFrame:
    """Return weekday gaps after each feed's first priced weekday, with the count before the gap."""
    last_weekday = literal(period.weekdays()[-1])
    return (
        count_instruments_by_feed(quotes, period)
        .where(is_weekday("quote_date"))
        .selectExpr(
            "*", f"lead(quote_date) OVER ({_BY_FEED} ORDER BY quote_date) AS resumed"
        )
        .selectExpr(
            "*",
            f"{next_weekday('quote_date')} AS first_day",
            f"coalesce({previous_weekday('resumed')}, {last_weekday}) AS last_day",
        )
        .where("first_day <= last_day")
        .selectExpr(
            *FEED_KEYS,
            "first_day",
            "last_day",
            f"{weekday_number('last_day')} - {weekday_number('quote_date')} AS n_weekdays",
            "n_instruments AS n_before",
            "resumed IS NULL AS ongoing",
        )
    )


def detect_coverage_drops(
    quotes: DataFrame,
    period: Period,
    baseline_days: int = 10,
    min_baseline: float = 2,
    alert_ratio: float = 0.5,
) -> DataFrame:
    """Return weekdays when a feed's count fell below ``alert_ratio`` times its trailing median."""
    baseline_window = f"""{_BY_FEED} ORDER BY quote_date
        ROWS BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"""
    return (
        build_feed_series(quotes, period)
        .selectExpr(
            "*",
            f"sort_array(collect_list(n_instruments) OVER ({baseline_window})) AS recent",
        )
        .where(f"size(recent) = {baseline_days}")
        .selectExpr("* EXCEPT (recent)", f"{median_of_sorted('recent')} AS baseline")
        .where(
            f"baseline >= {min_baseline} AND n_instruments < {alert_ratio} * baseline"
        )
        .selectExpr("*", "n_instruments / baseline AS ratio")
    )


def detect_level_shifts(
    quotes: DataFrame, period: Period, min_segment_days: int = 10
) -> DataFrame:
    """Find the best single change point in each feed's weekday series by least squares.

    With k of n days and a sum s of the total t before the split, the squared error decreases by
    (n*s - k*t)^2 / (n*k*(n - k)). That fraction is compared as an exact quotient and remainder, so
    that exact ties resolve to the earliest split regardless of the magnitude of the counts.
    """
    n = len(period.weekdays())
    feed_window = f"OVER ({_BY_FEED} ORDER BY quote_date)"
    return (
        build_feed_series(quotes, period)
        .selectExpr(
            *FEED_KEYS,
            "quote_date AS shift_date",
            f"row_number() {feed_window} - 1 AS k",
            f"sum(n_instruments) {feed_window} - n_instruments AS s",
            f"sum(n_instruments) OVER ({_BY_FEED}) AS t",
            f"max(n_instruments) OVER ({_BY_FEED}) AS peak",
        )
        .where(
            f"k BETWEEN {min_segment_days} AND {n - min_segment_days} AND t < {n} * peak"
        )
        .selectExpr(
            "*",
            f"CAST({n} * s - k * t AS decimal(18, 0)) AS gap",
            f"k * ({n} - k) AS weight",
            "gap * gap % weight AS remainder",
        )
        .selectExpr(
            *FEED_KEYS,
            "shift_date",
            "s / k AS mean_before",
            f"(t - s) / ({n} - k) AS mean_after",
            f"""row_number() OVER ({_BY_FEED} ORDER BY (gap * gap - remainder) / weight DESC,
                CAST(remainder AS double) / weight DESC, k) AS choice""",
        )
        .where("choice = 1")
        .drop("choice")
    )
