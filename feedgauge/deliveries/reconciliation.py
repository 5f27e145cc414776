"""Reconcile deliveries against the store to distinguish ingestion gaps from supplier gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.deliveries.selection import QUOTE_LAYOUT, QUOTE_PREFIX, deliveries
from feedgauge.functions.sql import any_present, exprs
from feedgauge.operators.lookup import lookup_join
from feedgauge.plans.quotes import COLUMN_ALIASES, select_keyed_quotes
from feedgauge.schemas import FEED_KEYS, LISTING_KEYS
from feedgauge.sources.landing import Landing
from feedgauge.storage.tables import get_partition_values
from feedgauge.storage.workspace import stash

_QUOTE_KEY = [*LISTING_KEYS, "quote_date"]
_FEED_DAY_KEY = [*FEED_KEYS, "quote_date"]
_PRICE_COLUMNS = [
    name for name, value_type in QUOTE_LAYOUT.items() if value_type == "float"
]


def reconcile(landing: Landing, quotes: DataFrame) -> DataFrame:
    """Return each supplier's latest line per quote key, with its ``n_stored`` count and ``status``.

    The status is the first match among ``day_missing`` (no stored rows for the feed on that date),
    ``quote_missing``, ``unpriced`` (the line has no price), ``matched`` (a stored row matches all
    of the line's non-null prices) and ``differs``. Only the delivered dates are read.
    """
    delivered = stash(_get_latest_lines(landing))
    stored = quotes.withColumnsRenamed(COLUMN_ALIASES)
    stored = stored.where(
        F.col("quote_date").isin(get_partition_values(delivered, "quote_date"))
    )

    # A stored row joins to one line per supplier; results are pre-aggregated before the shuffle.
    prices_match = " AND ".join(
        f"(sent.{name} IS NULL OR sent.{name} = {name})" for name in _PRICE_COLUMNS
    )
    match_results = (
        lookup_join(stored.select(*_QUOTE_KEY, *_PRICE_COLUMNS), delivered, _QUOTE_KEY)
        .groupBy("data_path", *_QUOTE_KEY)
        .agg(*exprs("count(*) AS n_stored", f"bool_or({prices_match}) AS is_matched"))
    )
    stored_feed_days = stored.selectExpr(*_FEED_DAY_KEY, "true AS has_day").distinct()
    return (
        lookup_join(delivered, stored_feed_days, _FEED_DAY_KEY, "left")
        .join(match_results, ["data_path", *_QUOTE_KEY], "left")
        .selectExpr(
            "data_path",
            *_QUOTE_KEY,
            "sent.file_id",
            "sent.line_no",
            "coalesce(n_stored, 0) AS n_stored",
            f"""CASE WHEN has_day IS NULL THEN 'day_missing'
                WHEN n_stored IS NULL THEN 'quote_missing'
                WHEN NOT {any_present(*(f"sent.{name}" for name in _PRICE_COLUMNS))} THEN 'unpriced'
                WHEN is_matched THEN 'matched' ELSE 'differs' END AS status""",
        )
    )


def _get_latest_lines(landing: Landing) -> DataFrame:
    files = landing.open(deliveries(landing, QUOTE_PREFIX))
    valid = files.valid(QUOTE_LAYOUT, carry=["data_path", "file_ctime"])
    lines = select_keyed_quotes(valid.where("asset_class IS NOT NULL"))
    latest_sql = f"max(struct(file_ctime, file_id, line_no, {', '.join(_PRICE_COLUMNS)})) AS sent"
    return lines.groupBy(*reversed(LISTING_KEYS), "quote_date", "data_path").agg(
        F.expr(latest_sql)
    )
