"""Price field audits: fill rates, coverage attribution and anomaly checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import month_start
from feedgauge.functions.pricing import DAILY_RULE, PriceRule
from feedgauge.functions.sql import all_present, exprs
from feedgauge.operators.day_sets import pack_days
from feedgauge.plans.quotes import COLUMN_ALIASES, priced_quotes
from feedgauge.schemas import (
    BEST_PAIR,
    CLOSING_PAIR,
    FEED_KEYS,
    LISTING_KEYS,
    PRICE_FIELDS,
)


def _exceeds(left: str, right: str) -> str:
    # Spark orders NaN above every number, but a comparison with NaN must not flag the row.
    return f"({left} > {right} AND NOT isnan({left}))"


PRICE_CHECKS = {
    "non_positive": f"least({', '.join(PRICE_FIELDS)}) <= 0",
    "not_a_number": f"isnan(greatest({', '.join(PRICE_FIELDS)}))",
    "crossed_pair": f"({_exceeds(*CLOSING_PAIR)} OR {_exceeds(*BEST_PAIR)})",
    "high_below_low": _exceeds("cours_plus_bas_trade", "cours_plus_haut_trade"),
}


def compute_fill_rates(quotes: DataFrame) -> DataFrame:
    """Compute the non-null rate of each price field per feed and month."""
    return (
        quotes.withColumnsRenamed(COLUMN_ALIASES)
        .where(all_present("exchange_code", "quote_date"))
        .groupBy(*FEED_KEYS, F.expr(f"{month_start('quote_date')} AS month"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                *(f"count({name}) AS {name}" for name in PRICE_FIELDS),
            )
        )
        .unpivot([*FEED_KEYS, "month", "n_rows"], None, "field", "n_filled")
        .selectExpr(
            *FEED_KEYS,
            "month",
            "field",
            "n_rows",
            "n_filled",
            "n_filled / n_rows AS fill_rate",
        )
    )


def compute_rule_attribution(
    quotes: DataFrame, rule: PriceRule = DAILY_RULE
) -> DataFrame:
    """Count the instrument-days each price rule group covers per feed, in total and exclusively."""
    conditions = {name: group.is_met() for name, group in rule.items()}

    def group_totals_sql(name: str) -> str:
        others_mask = " | ".join(["0L", *(other for other in rule if other != name)])
        return f"""struct('{name}' AS price_group, sum(bit_count({name})) AS n_days,
            sum(bit_count({name} & ~({others_mask}))) AS n_only)"""

    return (
        pack_days(priced_quotes(quotes, rule=rule), LISTING_KEYS, **conditions)
        .groupBy(*FEED_KEYS)
        .agg(F.expr(f"array({', '.join(map(group_totals_sql, rule))}) AS groups"))
        .selectExpr(*FEED_KEYS, "inline(groups)")
        .where("n_days > 0")
    )


def summarize_price_anomalies(quotes: DataFrame) -> DataFrame:
    """Summarize ``PRICE_CHECKS`` failures per feed: row count, instrument count and latest date."""
    labels_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in PRICE_CHECKS.items()
    )
    return (
        quotes.withColumnsRenamed(COLUMN_ALIASES)
        .where(" OR ".join(PRICE_CHECKS.values()))
        .selectExpr(
            *LISTING_KEYS, "quote_date", f"explode(array({labels_sql})) AS problem"
        )
        .where("problem IS NOT NULL")
        .groupBy(*FEED_KEYS, "problem")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count(DISTINCT instrument_id) AS n_instruments",
                "max(quote_date) AS last_date",
            )
        )
    )
