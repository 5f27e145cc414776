"""Classify weekdays on which an exchange has no prices and group exchanges with shared outages."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period, is_weekday
from feedgauge.functions.sql import exprs
from feedgauge.operators.calendars import fill_weekdays
from feedgauge.operators.day_sets import pack_days, unpack_date_spans, unpack_days
from feedgauge.operators.graphs import find_connected_components
from feedgauge.operators.overlap import compute_exchange_overlaps
from feedgauge.plans.exchanges import get_exchange_domiciles
from feedgauge.plans.quotes import priced_quotes
from feedgauge.storage.workspace import checkpoint

_EXCHANGE_KEY = ["exchange_code"]


def classify_silent_days(activity: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Classify each silent (unpriced) weekday between an exchange's first and last price.

    ``activity`` has an ``exchange_code`` and ``quote_date`` for each price. Peers are the other
    live exchanges of the same country. The verdict is ``global`` if no exchange was priced,
    ``unknown`` without peers, ``holiday`` if all peers were also silent, and otherwise ``outage``.
    """
    live_days = checkpoint(
        unpack_date_spans(pack_days(activity, _EXCHANGE_KEY), _EXCHANGE_KEY)
        .withColumnRenamed("present", "priced")
        .where(is_weekday("day"))
        .join(_get_domicile_sets(exchanges), "exchange_code", "left")
    )
    priced_days = live_days.groupBy("day").agg(F.expr("bool_or(priced) AS any_priced"))
    return (
        live_days.where("NOT priced")
        .join(_count_domicile_peers(live_days), ["home", "day"], "left")
        .join(priced_days, "day")
        .selectExpr(
            "exchange_code",
            "day AS silent_date",
            "coalesce(n_live - 1, 0) AS n_peers",
            "coalesce(n_priced, 0) AS n_peers_priced",
            """CASE WHEN NOT any_priced THEN 'global' WHEN n_peers = 0 THEN 'unknown'
                WHEN n_peers_priced = 0 THEN 'holiday' ELSE 'outage' END AS verdict""",
        )
    )


def find_co_outage_groups(
    quotes: DataFrame,
    period: Period,
    max_silent_ratio: Fraction = Fraction(1, 4),
    min_similarity: Fraction = Fraction(2, 5),
) -> DataFrame:
    """Group exchanges into connected components by the overlap of their silent days.

    Exchanges silent on more than ``max_silent_ratio`` of the weekdays are excluded. An edge
    requires a Jaccard similarity of at least ``min_similarity``.
    """
    priced_days = unpack_days(pack_days(priced_quotes(quotes, period), _EXCHANGE_KEY))
    eligible_exchanges = checkpoint(
        fill_weekdays(
            priced_days.selectExpr("*", "1 AS priced"),
            _EXCHANGE_KEY,
            period,
            ["priced"],
        )
        .groupBy("exchange_code")
        .agg(F.expr("collect_list(IF(priced = 0, quote_date, NULL)) AS silent_days"))
        .where(f"size(silent_days) <= {int(max_silent_ratio * len(period.weekdays()))}")
    )
    silent_days = eligible_exchanges.selectExpr(
        "exchange_code", "explode(silent_days) AS day"
    )
    numerator, denominator = min_similarity.as_integer_ratio()
    edges = (
        compute_exchange_overlaps(silent_days, "day")
        .where(f"{denominator} * n_shared >= {numerator} * (n_a + n_b - n_shared)")
        .selectExpr("exchange_a AS a", "exchange_b AS b")
    )
    components = find_connected_components(edges).withColumnRenamed(
        "node", "exchange_code"
    )
    return (
        eligible_exchanges.join(components, "exchange_code", "left")
        .selectExpr(
            "exchange_code",
            "CAST(size(silent_days) AS bigint) AS n_silent",
            "coalesce(group_id, exchange_code) AS group_id",
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY group_id) AS group_size")
    )


def _get_domicile_sets(exchanges: DataFrame) -> DataFrame:
    """Return each exchange's set of domiciles (nearly always just one) as ``home``."""
    domiciles = get_exchange_domiciles(exchanges).groupBy("exchange_code")
    return domiciles.agg(F.expr("sort_array(collect_list(domicile)) AS home"))


def _count_domicile_peers(live_days: DataFrame) -> DataFrame:
    """Count live and priced exchanges per domicile set and day, across all overlapping sets.

    Each exchange has exactly one set, so the counts can be summed without self-joining exchanges.
    """
    domiciles = (
        live_days.select("home")
        .distinct()
        .selectExpr("home", "explode(home) AS domicile")
    )
    overlapping_sets = (
        domiciles.join(domiciles.withColumnRenamed("home", "peer_home"), "domicile")
        .select("home", "peer_home")
        .distinct()
    )
    return (
        live_days.groupBy(F.expr("home AS peer_home"), "day")
        .agg(*exprs("count(*) AS n_live", "count_if(priced) AS n_priced"))
        .join(overlapping_sets, "peer_home")
        .groupBy("home", "day")
        .agg(*exprs("sum(n_live) AS n_live", "sum(n_priced) AS n_priced"))
    )
