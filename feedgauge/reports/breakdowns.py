"""Breakdowns of the report counts by geography, calendar and inclusion rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period, is_weekday, month_start
from feedgauge.functions.pricing import DAILY_RULE, MONTHLY_RULE, is_priced
from feedgauge.functions.sql import exprs
from feedgauge.operators.calendars import build_periodic_calendar
from feedgauge.operators.day_sets import merge_days, pack_days, unpack_days
from feedgauge.operators.lookup import lookup_join
from feedgauge.plans.exchanges import get_exchange_countries, get_exchange_labels
from feedgauge.plans.quotes import (
    get_listing_months,
    filter_by_master_type,
    priced_quotes,
)
from feedgauge.schemas import FEED_KEYS, LISTING_KEYS
from feedgauge.storage.workspace import checkpoint

# Reasons for including an instrument in the monthly report, from the strictest rule to the loosest.
MONTHLY_REASONS = ("n_daily", "n_weekend", "n_best_pair", "n_equity_shard")


def build_geographic_rollup(
    quotes: DataFrame, exchanges: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count distinct instruments and exchanges per class and month by country, region and world."""
    exchange_regions = (
        get_exchange_countries(exchanges, countries)
        .join(regions, "country", "left")
        .selectExpr("exchange_code", "country", "coalesce(region, 'other') AS region")
    )
    world_keys = ["asset_class", "month"]
    country_keys = [*world_keys, "region", "country"]
    listing_months = checkpoint(get_listing_months(priced_quotes(quotes)))

    def aggregate_by_level(df: DataFrame, count_sql: str) -> DataFrame:
        return df.groupingSets(
            [country_keys, [*world_keys, "region"], world_keys], *country_keys
        ).agg(F.expr(count_sql))

    # Count exchanges separately on a small input, so listings are only expanded per grouping set.
    instrument_counts = aggregate_by_level(
        lookup_join(listing_months, exchange_regions, ["exchange_code"]),
        "count(DISTINCT instrument_id) AS n_instruments",
    )
    exchange_counts = aggregate_by_level(
        listing_months.select(*FEED_KEYS, "month")
        .distinct()
        .join(exchange_regions, "exchange_code"),
        "count(DISTINCT exchange_code) AS n_exchanges",
    )
    return (
        instrument_counts.unionByName(exchange_counts, allowMissingColumns=True)
        .groupBy(*country_keys)
        .agg(
            *exprs(
                "max(n_instruments) AS n_instruments", "max(n_exchanges) AS n_exchanges"
            )
        )
        .selectExpr(
            *world_keys,
            """CASE WHEN region IS NULL THEN 'world' WHEN country IS NULL THEN 'region'
                ELSE 'country' END AS level""",
            "region",
            "country",
            "n_instruments",
            "n_exchanges",
        )
    )


def count_outside_regions(
    quotes: DataFrame,
    instruments: DataFrame,
    exchanges: DataFrame,
    countries: DataFrame,
    regions: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute equity coverage under the daily rule for each country not mapped to a region.

    ``n_unseen`` counts the instruments that appear in no regional report.
    """
    exchange_countries = (
        get_exchange_labels(exchanges, countries)
        .join(regions, "country", "left")
        .selectExpr("exchange_code", "country", "region IS NOT NULL AS reported")
        .distinct()
    )
    listings = (
        priced_quotes(quotes, period)
        .where(f"asset_class = 'actions' AND {is_weekday('quote_date')}")
        .select(*LISTING_KEYS)
        .distinct()
    )
    return (
        lookup_join(
            filter_by_master_type(listings, instruments, ["actions"]),
            exchange_countries,
            ["exchange_code"],
        )
        .selectExpr("*", "bool_or(reported) OVER (PARTITION BY instrument_id) AS seen")
        .where("NOT reported")
        .groupBy("country")
        .agg(
            *exprs(
                "count(DISTINCT exchange_code) AS n_exchanges",
                "count(DISTINCT instrument_id) AS n_instruments",
                "count(DISTINCT IF(seen, NULL, instrument_id)) AS n_unseen",
            )
        )
    )


def count_monthly_by_reason(
    quotes: DataFrame, instruments: DataFrame, period: Period
) -> DataFrame:
    """Break down monthly counts by each instrument's first match in ``MONTHLY_REASONS``."""
    daily, weekend, best_pair, equity_shard = range(len(MONTHLY_REASONS))
    reason_sql = f"""CASE WHEN NOT {is_priced(DAILY_RULE)} THEN {best_pair}
        WHEN {is_weekday("quote_date")} THEN {daily} ELSE {weekend} END"""
    shard_listings = (
        priced_quotes(quotes, period, MONTHLY_RULE)
        .groupBy(*LISTING_KEYS, F.expr(f"{month_start('quote_date')} AS month"))
        .agg(F.expr(f"min({reason_sql}) AS reason"))
    )
    index_candidate_sql = f"""IF(asset_class = 'actions',
        struct('indices' AS asset_class, {equity_shard} AS reason), NULL)"""
    report_candidates = shard_listings.selectExpr(
        "exchange_code",
        "instrument_id",
        "month",
        f"inline(array(struct(asset_class, reason), {index_candidate_sql}))",
    ).where("asset_class IS NOT NULL")
    count_exprs = [
        f"count_if(reason = {code}) AS {name}"
        for code, name in enumerate(MONTHLY_REASONS)
    ]
    return (
        filter_by_master_type(report_candidates, instruments)
        .groupBy(*LISTING_KEYS, "month")
        .agg(F.expr("min(reason) AS reason"))
        .groupBy(*FEED_KEYS, "month")
        .agg(*exprs(*count_exprs, "count(*) AS n_monthly"))
    )


def count_on_calendar_dates(quotes: DataFrame, period: Period) -> DataFrame:
    """Count priced instruments and exchanges across all classes per calendar frequency and date."""
    code_day_sets = pack_days(
        priced_quotes(quotes, period), ["exchange_code", "instrument_id"]
    ).unpivot(
        ["block_start", "days"], ["exchange_code", "instrument_id"], "kind", "code"
    )
    daily_counts = (
        unpack_days(merge_days(code_day_sets, ["kind", "code"]))
        .groupBy(F.expr("quote_date AS calendar_date"))
        .agg(
            *exprs(
                "count_if(kind = 'instrument_id') AS n_instruments",
                "count_if(kind = 'exchange_code') AS n_exchanges",
            )
        )
    )
    return (
        build_periodic_calendar(quotes.sparkSession, period)
        .join(daily_counts, "calendar_date", "left")
        .select("frequency", "calendar_date", "n_instruments", "n_exchanges")
        .fillna(0)
    )
