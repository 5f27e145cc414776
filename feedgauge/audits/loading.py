"""Ingestion audits for duplicate, late-arriving and misrouted quotes."""

from pyspark.sql import DataFrame

from feedgauge.functions.dates import DAILY_WINDOW_DAYS
from feedgauge.functions.sql import exprs
from feedgauge.operators.frames import estimate_num_partitions
from feedgauge.operators.histograms import build_cumulative_histogram, quantile_sql
from feedgauge.plans.quotes import select_keyed_quotes
from feedgauge.schemas import FEED_KEYS, LISTING_KEYS, PRICE_FIELDS


def find_duplicates(quotes: DataFrame) -> DataFrame:
    """Count duplicate (listing, date) keys, price conflicts and cross-shard duplicates per feed.

    Rows are compared by 64-bit hashes, so only two values are shuffled instead of every price
    column. Hashes are only compared within the same listing and date, which limits collision risk.
    """
    # Spark's hash functions skip nulls, so also hash a bitmask of the non-null fields.
    non_null_mask = " + ".join(
        f"IF({name} IS NULL, 0, {2**i})" for i, name in enumerate(PRICE_FIELDS)
    )
    key_stats = (
        select_keyed_quotes(quotes)
        .selectExpr(
            *LISTING_KEYS,
            "quote_date",
            f"xxhash64({non_null_mask}, {', '.join(PRICE_FIELDS)}) AS prices",
            "xxhash64(continent, shard_year) AS shard",
        )
        # Most keys are unique, so partial aggregation before the shuffle would only waste memory.
        .repartition(estimate_num_partitions(quotes), *LISTING_KEYS, "quote_date")
        .groupBy(*LISTING_KEYS, "quote_date")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "min(prices) != max(prices) AS conflicting",
                "min(shard) != max(shard) AS cross_shard",
            )
        )
    )
    return key_stats.groupBy(*FEED_KEYS).agg(
        *exprs(
            "count(*) AS n_keys",
            "count_if(n_rows > 1) AS n_repeated",
            "sum(n_rows - 1) AS n_surplus_rows",
            "count_if(conflicting) AS n_conflicting",
            "count_if(cross_shard) AS n_cross_shard",
        )
    )


def compute_load_lags(
    quotes: DataFrame, report_days: int = DAILY_WINDOW_DAYS
) -> DataFrame:
    """Summarize the lag in days between quote date and load date for each feed.

    Quotes loaded more than ``report_days`` days late never appeared in a daily report.
    """
    lags = quotes.where("place IS NOT NULL").selectExpr(
        "asset_class",
        "place AS exchange_code",
        "datediff(date_loading, date_cotation) AS lag",
    )
    return (
        build_cumulative_histogram(lags, FEED_KEYS, "lag")
        .groupBy(*FEED_KEYS)
        .agg(
            *exprs(
                "sum(n) AS n_rows",
                "sum(IF(lag < 0, n, 0)) AS n_early",
                f"sum(IF(lag > {report_days}, n, 0)) AS n_missed",
                f"{quantile_sql('lag', 50)} AS lag_p50",
                f"{quantile_sql('lag', 95)} AS lag_p95",
                "max(lag) AS lag_max",
            )
        )
    )


def find_misrouted_quotes(quotes: DataFrame) -> DataFrame:
    """Summarize quotes stored outside the most common continent for their exchange."""
    continent_stats = (
        quotes.where("place IS NOT NULL")
        .groupBy(*exprs("place AS exchange_code", "continent"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "min(date_cotation) AS first_date",
                "max(date_cotation) AS last_date",
            )
        )
    )
    exchange_window = "OVER (PARTITION BY exchange_code)"
    return continent_stats.selectExpr(
        "*",
        f"min_by(continent, struct(-n_rows, continent)) {exchange_window} AS usual_continent",
        f"n_rows / sum(n_rows) {exchange_window} AS share",
    ).where("continent != usual_continent")
