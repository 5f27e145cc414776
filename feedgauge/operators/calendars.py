"""Calendar generation and gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import Period, is_weekday
from feedgauge.functions.sql import is_in, literal, partition_by

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _build_frequency_predicates(date_col: str) -> dict[str, str]:
    predicates = {
        "day": "true",
        "business_day": is_weekday(date_col),
        "week": f"weekday({date_col}) = 6",
    }
    for unit, n_months in (("month", 1), ("quarter", 3), ("year", 12)):
        first_day = f"trunc({date_col}, '{unit}')"
        last_day = f"date_sub(add_months({first_day}, {n_months}), 1)"
        first_weekday = f"date_add({first_day}, IF({is_weekday(first_day)}, 0, 7 - weekday({first_day})))"
        last_weekday = f"date_sub({last_day}, greatest(weekday({last_day}) - 4, 0))"
        predicates[f"{unit}_start"] = f"{date_col} = {first_day}"
        predicates[f"{unit}_end"] = f"{date_col} = {last_day}"
        predicates[f"business_{unit}_start"] = f"{date_col} = {first_weekday}"
        predicates[f"business_{unit}_end"] = f"{date_col} = {last_weekday}"
    return predicates


_FREQUENCY_PREDICATES = _build_frequency_predicates("calendar_date")
FREQUENCIES = tuple(_FREQUENCY_PREDICATES)


def build_business_calendar(
    spark: SparkSession, period: Period, week_mask: Sequence[str] = DAY_NAMES[:5]
) -> DataFrame:
    """Return each ``calendar_date`` in the period whose day of the week is in ``week_mask``."""
    weekday_indices = [DAY_NAMES.index(name) for name in week_mask]
    return _build_date_range(spark, period).where(
        is_in("weekday(calendar_date)", weekday_indices)
    )


def build_periodic_calendar(
    spark: SparkSession, period: Period, frequencies: Sequence[str] = FREQUENCIES
) -> DataFrame:
    """Return the ``(frequency, calendar_date)`` pairs in the period. Weeks end on Sunday."""
    if not frequencies or not set(frequencies) <= set(FREQUENCIES):
        raise ValueError(f"Expected frequencies among {FREQUENCIES}, got {frequencies}")
    matches = ", ".join(
        f"IF({_FREQUENCY_PREDICATES[name]}, '{name}', NULL)" for name in frequencies
    )
    return (
        _build_date_range(spark, period)
        .selectExpr(f"explode(array({matches})) AS frequency", "calendar_date")
        .where("frequency IS NOT NULL")
    )


def fill_weekdays(
    series: DataFrame, keys: Sequence[str], period: Period, count_cols: Sequence[str]
) -> DataFrame:
    """Fill gaps so that each key has a row for every weekday in the period, and drop weekends.

    ``series`` must have one row per key and ``quote_date`` within the period. Each row is exploded
    to cover the dates up to the next row, with zeros in ``count_cols``. This avoids a join and
    keeps the result partitioned by key for downstream window functions.
    """
    date_window = f"OVER ({partition_by(keys)} ORDER BY quote_date)"
    return (
        series.selectExpr(
            "*",
            f"IF(lag(quote_date) {date_window} IS NULL, {literal(period.start)}, quote_date) AS since",
            f"coalesce(date_sub(lead(quote_date) {date_window}, 1), {literal(period.end)}) AS through",
        )
        .selectExpr(
            "*", "explode(sequence(unix_date(since), unix_date(through))) AS day"
        )
        .selectExpr(
            *keys,
            "date_from_unix_date(day) AS quote_date",
            *(
                f"IF(day = unix_date(quote_date), {name}, 0) AS {name}"
                for name in count_cols
            ),
        )
        .where(is_weekday("quote_date"))
    )


def _build_date_range(spark: SparkSession, period: Period) -> DataFrame:
    return spark.range(0, len(period.days()), numPartitions=1).selectExpr(
        f"date_add({literal(period.start)}, CAST(id AS int)) AS calendar_date"
    )
