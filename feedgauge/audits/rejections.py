"""Audits for quotes excluded from reports and the lookup table gaps that cause exclusions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import is_weekday, month_start
from feedgauge.functions.pricing import is_priced
from feedgauge.functions.sql import all_present, exprs
from feedgauge.operators.lookup import lookup_join
from feedgauge.plans.exchanges import get_exchange_labels
from feedgauge.plans.quotes import get_master_classes
from feedgauge.storage.tables import replace_table


def with_outcome(
    quotes: DataFrame,
    instruments: DataFrame,
    exchanges: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Add ``outcome``: the first daily report rule that the quote fails, or ``counted``.

    Returns exactly one row per input quote.
    """
    enriched = lookup_join(
        quotes, _get_named_exchanges(exchanges, countries), ["place"], "left"
    )
    enriched = lookup_join(
        enriched,
        _find_unmatched_instruments(quotes, instruments),
        ["asset_class", "identifiant"],
        "left",
    )
    return enriched.selectExpr(
        *quotes.columns,
        f"""CASE
            WHEN date_cotation IS NULL THEN 'no_date'
            WHEN NOT {is_weekday("date_cotation")} THEN 'weekend'
            WHEN identifiant IS NULL THEN 'no_id'
            WHEN NOT {is_priced()} THEN 'unpriced'
            WHEN is_unknown THEN 'unknown_instrument'
            WHEN NOT is_unknown THEN 'other_type'
            WHEN has_country IS NULL THEN 'unknown_exchange'
            WHEN NOT has_country THEN 'unknown_country'
            ELSE 'counted'
        END AS outcome""",
    )


def quarantine_dropped(tagged_quotes: DataFrame, output_dir: str) -> DataFrame:
    """Write the rejected quotes to ``output_dir/dropped_quotes`` and return them."""
    dropped_quotes = tagged_quotes.where("outcome != 'counted'")
    return replace_table(dropped_quotes, output_dir, "dropped_quotes")


def build_rejection_funnel(quotes: DataFrame, dropped_quotes: DataFrame) -> DataFrame:
    """Return ``n_rows`` per asset class, month and outcome.

    The ``counted`` total is all quotes minus dropped quotes, which avoids joining every quote to
    the lookup tables a second time.
    """
    month, n_rows = exprs(f"{month_start('date_cotation')} AS month", "count(*) AS n")
    totals = (
        quotes.groupBy("asset_class", month)
        .agg(n_rows)
        .selectExpr("*", "'counted' AS outcome")
    )
    adjustments = (
        dropped_quotes.groupBy("asset_class", month, "outcome")
        .agg(n_rows)
        .selectExpr(
            "asset_class",
            "month",
            "explode(map(outcome, n, 'counted', -n)) AS (outcome, n)",
        )
    )
    return (
        totals.unionByName(adjustments)
        .groupBy("asset_class", "month", "outcome")
        .agg(F.expr("sum(n) AS n_rows"))
        .where("n_rows > 0")
    )


def find_unmatched_keys(
    quotes: DataFrame, instruments: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Find quote join keys whose lookup records are missing, incomplete or ambiguous."""
    key_stats = (
        quotes.groupBy(*exprs("identifiant AS instrument", "place AS exchange"))
        .agg(
            *exprs(
                "count(*) AS n",
                "min(date_cotation) AS since",
                "max(date_cotation) AS until",
            )
        )
        .unpivot(["n", "since", "until"], ["instrument", "exchange"], "kind", "code")
        .where("code IS NOT NULL")
        .groupBy("kind", "code")
        .agg(
            *exprs(
                "sum(n) AS n_rows",
                "min(since) AS first_date",
                "max(until) AS last_date",
            )
        )
    )
    lookup_counts = _count_distinct_descriptions(
        instruments, "instrument", "code_valoren", "instrument_type"
    ).union(
        _count_distinct_descriptions(
            exchanges, "exchange", "code_place_vdf", "domicile", "nom_long"
        )
    )
    return (
        key_stats.join(lookup_counts, ["kind", "code"], "left")
        .where("NOT n_descriptions <=> 1")
        .selectExpr(
            "kind",
            "code",
            """CASE WHEN n_descriptions IS NULL THEN 'unknown'
                WHEN n_descriptions = 0 THEN 'incomplete' ELSE 'ambiguous' END AS problem""",
            "n_rows",
            "first_date",
            "last_date",
        )
    )


def _get_named_exchanges(exchanges: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each named ``place``, with ``has_country`` set if any named row has a country."""
    labels = get_exchange_labels(exchanges, countries).selectExpr(
        "exchange_code AS place", "country"
    )
    return (
        exchanges.where("nom_long IS NOT NULL")
        .selectExpr("code_place_vdf AS place")
        .distinct()
        .join(labels, "place", "left")
        .groupBy("place")
        .agg(F.expr("count(country) > 0 AS has_country"))
    )


def _find_unmatched_instruments(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find quoted instrument ids with no master record for their asset class.

    ``is_unknown`` marks ids that are missing from the master entirely. The result is much smaller
    than the master, so it can be broadcast even when the master is too large.
    """
    master_classes = get_master_classes(instruments).withColumnRenamed(
        "instrument_id", "identifiant"
    )
    known_ids = instruments.selectExpr(
        "code_valoren AS identifiant", "true AS is_known"
    ).distinct()
    return (
        quotes.select("asset_class", "identifiant")
        .distinct()
        .join(master_classes, ["asset_class", "identifiant"], "left_anti")
        .join(known_ids, "identifiant", "left")
        .selectExpr("asset_class", "identifiant", "is_known IS NULL AS is_unknown")
    )


def _count_distinct_descriptions(
    lookup: DataFrame, kind: str, key_column: str, *columns: str
) -> DataFrame:
    """Count distinct combinations of ``columns`` per key, ignoring any that contain a null."""
    return (
        lookup.where(all_present(key_column))
        .groupBy(*exprs(f"'{kind}' AS kind", f"{key_column} AS code"))
        .agg(F.expr(f"count(DISTINCT {', '.join(columns)}) AS n_descriptions"))
    )
