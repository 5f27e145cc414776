"""Closing prices on the business-day calendar, with short gaps forward-filled."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import DAILY_WINDOW_DAYS, Period, is_weekday
from feedgauge.functions.sql import literal, partition_by
from feedgauge.plans.quotes import select_keyed_quotes
from feedgauge.schemas import LISTING_KEYS


def build_price_panel(
    quotes: DataFrame, period: Period, max_age_days: int = DAILY_WINDOW_DAYS
) -> DataFrame:
    """Return the latest close and its age per listing and weekday, up to ``max_age_days`` old.

    Only positive, finite closes are used. Closes on the same date are deduplicated by latest load,
    then highest price. Each close is exploded into the days it fills, avoiding a calendar join.
    """
    scan_period = Period(period.start - timedelta(max_age_days), period.end)
    closes = (
        select_keyed_quotes(quotes, scan_period)
        .where("cours_cloture_trade > 0 AND cours_cloture_trade < double('inf')")
        .groupBy(*reversed(LISTING_KEYS), F.expr("quote_date AS price_date"))
        .agg(
            F.expr(
                "max(struct(date_loading, cours_cloture_trade AS close)).close AS close_price"
            )
        )
    )
    next_date = (
        f"lead(price_date) OVER ({partition_by(LISTING_KEYS)} ORDER BY price_date)"
    )
    fill_limit = f"""least({max_age_days}, datediff({next_date}, price_date) - 1,
        datediff({literal(period.end)}, price_date))"""
    return (
        closes.selectExpr("*", f"{fill_limit} AS oldest")
        .selectExpr("*", "explode(sequence(0, oldest)) AS age_days")
        .withColumn("panel_date", F.expr("date_add(price_date, age_days)"))
        .where(f"{is_weekday('panel_date')} AND {period.contains('panel_date')}")
        .select(*LISTING_KEYS, "panel_date", "price_date", "close_price", "age_days")
    )
