"""Track instrument migrations from closed exchanges to their successors."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period
from feedgauge.functions.sql import exprs, literal
from feedgauge.operators.graphs import resolve_chains
from feedgauge.operators.lookup import lookup_join
from feedgauge.plans.quotes import priced_quotes
from feedgauge.storage.workspace import checkpoint


def find_migrations(
    quotes: DataFrame, period: Period, closed_before: date, within_days: int = 30
) -> DataFrame:
    """Count migrated instruments per closed exchange and destination exchange.

    An exchange is closed if its last price is before ``closed_before``. Candidates (``n_leavers``)
    are the instruments priced there in its last ``within_days``. A candidate has migrated if its
    first price on another exchange falls in the ``within_days`` after the closure.
    """
    date_spans = checkpoint(
        priced_quotes(quotes, period)
        .groupBy("exchange_code", "instrument_id")
        .agg(*exprs("min(quote_date) AS first_date", "max(quote_date) AS last_date"))
    )
    closures = (
        date_spans.groupBy("exchange_code")
        .agg(F.expr("max(last_date) AS closed_on"))
        .where(f"closed_on < {literal(closed_before)}")
    )
    candidates = (
        lookup_join(date_spans, closures, ["exchange_code"])
        .where(f"datediff(closed_on, last_date) <= {within_days}")
        .selectExpr("exchange_code AS from_exchange", "closed_on", "instrument_id")
    )

    # Bin the range join by date so candidates only match listings that started near the closure.
    listing_starts = date_spans.selectExpr(
        "instrument_id",
        "exchange_code AS to_exchange",
        "first_date",
        f"floor(unix_date(first_date) / {within_days}) AS band",
    )
    closure_bin = f"floor(unix_date(closed_on) / {within_days})"
    migrations = (
        candidates.selectExpr(
            "*", f"explode(array({closure_bin}, {closure_bin} + 1)) AS band"
        )
        .join(listing_starts, ["instrument_id", "band"])
        .where(f"datediff(first_date, closed_on) BETWEEN 1 AND {within_days}")
        .groupBy("from_exchange", "to_exchange", "closed_on")
        .agg(F.expr("count(*) AS n_moved"))
    )
    totals = candidates.groupBy("from_exchange").agg(F.expr("count(*) AS n_leavers"))
    return migrations.join(totals, "from_exchange").selectExpr(
        "from_exchange",
        "to_exchange",
        "closed_on",
        "n_leavers",
        "n_moved",
        "n_moved / n_leavers AS share",
    )


def resolve_succession_chains(migrations: DataFrame) -> DataFrame:
    """Resolve each exchange's direct and final successor from the output of ``find_migrations``.

    The successor is the destination that received the most candidates, and at least half of them.
    It was still priced after its predecessor closed, so chains cannot contain cycles.
    """
    edges = (
        migrations.where("2 * n_moved >= n_leavers")
        .groupBy(F.expr("from_exchange AS node"))
        .agg(F.expr("min_by(to_exchange, struct(-n_moved, to_exchange)) AS target"))
    )
    return resolve_chains(edges).selectExpr(
        "node AS exchange_code",
        "target AS successor",
        "chain_end AS final_exchange",
        "CAST(n_hops AS int) AS n_hops",
    )
