"""Transformations from stored quotes to the listings and daily counts used by the analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedgauge.functions.dates import Period, month_start
from feedgauge.functions.pricing import DAILY_RULE, PriceRule, is_priced
from feedgauge.functions.sql import all_present, is_in, map_column_values
from feedgauge.operators.calendars import fill_weekdays
from feedgauge.operators.day_sets import count_by_day, pack_days
from feedgauge.schemas import ASSET_CLASSES, FEED_KEYS, INSTRUMENT_TYPES, LISTING_KEYS

# Maps the key columns of a stored quote to their output names.
COLUMN_ALIASES = {
    "place": "exchange_code",
    "identifiant": "instrument_id",
    "date_cotation": "quote_date",
}


def select_keyed_quotes(quotes: DataFrame, period: Period | None = None) -> DataFrame:
    """Select quotes with a non-null exchange, instrument and date, and rename those columns."""
    keyed_quotes = quotes.where(all_present(*COLUMN_ALIASES)).withColumnsRenamed(
        COLUMN_ALIASES
    )
    return (
        keyed_quotes
        if period is None
        else keyed_quotes.where(period.contains("quote_date"))
    )


def priced_quotes(
    quotes: DataFrame, period: Period | None = None, rule: PriceRule = DAILY_RULE
) -> DataFrame:
    """Return quotes with non-null keys and a valid price under ``rule``."""
    return select_keyed_quotes(quotes, period).where(is_priced(rule))


def get_master_classes(
    instruments: DataFrame, classes: Sequence[str] = ASSET_CLASSES
) -> DataFrame:
    """Return distinct ``(asset_class, instrument_id)`` pairs based on instrument master types."""
    type_to_class = {INSTRUMENT_TYPES[name]: name for name in classes}
    return (
        instruments.where(is_in("instrument_type", type_to_class))
        .selectExpr(
            f"{map_column_values('instrument_type', type_to_class)} AS asset_class",
            "code_valoren AS instrument_id",
        )
        .distinct()
    )


def filter_by_master_type(
    df: DataFrame, instruments: DataFrame, classes: Sequence[str] = ASSET_CLASSES
) -> DataFrame:
    """Keep rows whose ``asset_class`` matches the instrument's type in the instrument master.

    ``df`` should already be aggregated by instrument. A small master is broadcast and Catalyst
    pushes the join below the aggregation; a large one is shuffle-joined without instrument skew.
    """
    master_classes = get_master_classes(instruments, classes)
    return df.join(master_classes, ["asset_class", "instrument_id"], "left_semi")


def count_instruments_by_feed(quotes: DataFrame, period: Period) -> DataFrame:
    """Count priced instruments per feed and ``quote_date``, omitting days with none."""
    return count_by_day(
        pack_days(priced_quotes(quotes, period), LISTING_KEYS), FEED_KEYS
    )


def build_feed_series(quotes: DataFrame, period: Period) -> DataFrame:
    """Count priced instruments per feed for every weekday in the period, filling gaps with zero."""
    return fill_weekdays(
        count_instruments_by_feed(quotes, period), FEED_KEYS, period, ["n_instruments"]
    )


def get_listing_months(keyed_quotes: DataFrame) -> DataFrame:
    """Return the distinct combinations of listing and ``month``."""
    return keyed_quotes.selectExpr(
        *LISTING_KEYS, f"{month_start('quote_date')} AS month"
    ).distinct()
