"""Detect feed incidents and rank them by severity for triage.

Each feed is measured against its own baseline. Three signals are compared with the feed's recent
median for the same day of the week and scaled by their typical dispersion: instruments priced,
price fields populated per quote, and load delay in days. A shortfall shared by other exchanges in
the same country is probably a holiday and is down-weighted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import DAILY_WINDOW_DAYS, Period, weekday_number
from feedgauge.functions.sql import exprs, literal, partition_by
from feedgauge.functions.statistics import median_of_sorted
from feedgauge.operators.calendars import fill_weekdays
from feedgauge.plans.exchanges import get_exchange_domiciles
from feedgauge.plans.quotes import count_instruments_by_feed, priced_quotes
from feedgauge.schemas import FEED_KEYS, PRICE_FIELDS

_BY_FEED = partition_by(FEED_KEYS)
_SIGNALS = ("n", "fields", "delay")
_LOOKBACK_WEEKS = 9

# Converts a median absolute deviation to a standard deviation, assuming Gaussian noise.
_MAD_TO_SIGMA = 1.4826

# Estimated fraction of a feed's instruments affected by one day of each kind of incident.
_SHARE_AFFECTED = """CASE kind
    WHEN 'late' THEN 0.5 * least((observed - usual) / 5, 1)
    WHEN 'fewer_fields' THEN 0.5 * (1 - observed / usual)
    ELSE (1 - observed / usual) * (1 - 0.95 * holiday_likelihood)
END"""


def rank_incidents(
    quotes: DataFrame,
    exchanges: DataFrame,
    history: Period,
    window: Period,
    min_deviation: float = 3,
) -> DataFrame:
    """Return the incidents that extend into ``window``, ranked by descending severity.

    An incident is a run of consecutive weekdays on which one of a feed's signals is at least
    ``min_deviation`` standard deviations worse than its baseline. Its ``score`` is the number of
    instrument-days affected within the window, doubled if the incident is ongoing.
    """
    daily_signals = _with_holiday_likelihood(
        _with_baselines(_compute_daily_signals(quotes, history)), exchanges
    )
    anomalies = _compute_deviations(daily_signals).where(
        f"deviation >= {min_deviation}"
    )
    row_number = f"row_number() OVER ({_BY_FEED}, kind ORDER BY quote_date)"
    impact = f"IF({window.contains('quote_date')}, usual_n * {_SHARE_AFFECTED}, 0)"
    incidents = (
        anomalies.selectExpr(
            "*", f"{weekday_number('quote_date')} - {row_number} AS run_no"
        )
        .groupBy(*FEED_KEYS, "kind", "run_no")
        .agg(
            *exprs(
                "min(quote_date) AS first_day",
                "max(quote_date) AS last_day",
                "count(*) AS n_weekdays",
                f"max(quote_date) = {literal(window.weekdays()[-1])} AS ongoing",
                "round(avg(usual), 3) AS usual",
                "round(avg(observed), 3) AS observed",
                "round(max(deviation), 3) AS deviation",
                "round(avg(holiday_likelihood), 3) AS holiday_likelihood",
                f"sum({impact}) AS impact",
            )
        )
        .where(window.contains("last_day"))
        .selectExpr(
            "* EXCEPT (run_no, impact)", "round(impact * IF(ongoing, 2, 1), 3) AS score"
        )
    )
    # An unpartitioned ranking is safe: regardless of quote volume, there are at most three
    # incidents per feed and weekday of the window.
    order_by = (
        f"ORDER BY score DESC, deviation DESC, {', '.join(FEED_KEYS)}, kind, first_day"
    )
    return incidents.selectExpr(f"row_number() OVER ({order_by}) AS incident_rank", "*")


def _compute_daily_signals(quotes: DataFrame, period: Period) -> DataFrame:
    """Compute signals per feed and weekday. Days with no quotes get null ``fields`` and ``delay``."""
    n_fields = " + ".join(f"IF({name} IS NULL, 0, 1)" for name in PRICE_FIELDS)
    # Clip the delay so that a single quote loaded months late does not flag the whole day as late.
    delay = (
        f"least(greatest(datediff(date_loading, quote_date), 0), {DAILY_WINDOW_DAYS})"
    )
    volumes = (
        priced_quotes(quotes, period)
        .groupBy(*FEED_KEYS, "quote_date")
        .agg(
            *exprs(
                "count(*) AS n_quotes",
                f"sum({n_fields}) AS fields",
                f"sum({delay}) AS delay",
            )
        )
    )
    daily_totals = volumes.join(
        count_instruments_by_feed(quotes, period), [*FEED_KEYS, "quote_date"]
    )
    filled = fill_weekdays(
        daily_totals,
        FEED_KEYS,
        period,
        ["n_instruments", "n_quotes", "fields", "delay"],
    )
    return filled.selectExpr(
        *FEED_KEYS,
        "quote_date",
        "n_quotes",
        "CAST(n_instruments AS double) AS n",
        "try_divide(fields, n_quotes) AS fields",
        "try_divide(delay, n_quotes) AS delay",
    )


def _with_baselines(daily_signals: DataFrame) -> DataFrame:
    """Add ``usual_`` (rolling median) and ``scatter_`` (scaled MAD) columns for each signal."""
    weekday_window = f"""OVER ({_BY_FEED}, weekday(quote_date) ORDER BY quote_date
        ROWS BETWEEN {_LOOKBACK_WEEKS} PRECEDING AND 1 PRECEDING)"""
    lookbacks = [
        f"sort_array(collect_list({x}) {weekday_window}) AS past_{x}" for x in _SIGNALS
    ]
    baselines = [f"{median_of_sorted(f'past_{x}')} AS usual_{x}" for x in _SIGNALS]
    dispersions = [
        f"{_MAD_TO_SIGMA} * median(abs({x} - usual_{x})) OVER ({_BY_FEED}) AS scatter_{x}"
        for x in _SIGNALS
    ]
    return (
        daily_signals.selectExpr("*", *lookbacks)
        .selectExpr("*", *baselines)
        .selectExpr("*", *dispersions)
    )


def _with_holiday_likelihood(
    daily_signals: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Add ``holiday_likelihood``: the fraction of expected prices missing at same-country peers.

    The value is smoothed towards 0.5, which is also the result for an exchange with no peers.
    """
    domiciles = get_exchange_domiciles(exchanges).groupBy("exchange_code")
    exchange_countries = domiciles.agg(F.expr("min(domicile) AS home"))
    by_country = "PARTITION BY quote_date, home, IF(home IS NULL, exchange_code, NULL)"

    def sum_over_peers(expr: str) -> str:
        return f"(sum({expr}) OVER ({by_country}) - sum({expr}) OVER ({by_country}, exchange_code))"

    shortfall = sum_over_peers("greatest(usual_n - n, 0)")
    expected = sum_over_peers("usual_n")
    return daily_signals.join(exchange_countries, "exchange_code", "left").selectExpr(
        "*", f"({shortfall} + 0.5) / ({expected} + 1) AS holiday_likelihood"
    )


def _compute_deviations(daily_signals: DataFrame) -> DataFrame:
    """Unpivot to one row per signal, with ``kind``, ``usual``, ``observed`` and ``deviation``."""

    def build_signal_struct(
        kind: str, name: str, direction: int, noise_floor: str
    ) -> str:
        """Build the SQL struct for one signal. ``direction`` is the sign of an adverse change.

        A stable feed has zero dispersion, so ``noise_floor`` sets a minimum scale equal to the
        variation that a few instruments could cause.
        """
        scale = f"greatest(scatter_{name}, {noise_floor})"
        return f"""struct({kind} AS kind, usual_{name} AS usual, {name} AS observed,
            {direction} * ({name} - usual_{name}) / {scale} AS deviation)"""

    structs = [
        build_signal_struct(
            "IF(n = 0, 'silent', 'fewer_instruments')",
            "n",
            -1,
            "0.4 * sqrt(usual_n + 1)",
        ),
        build_signal_struct(
            "'fewer_fields'", "fields", -1, "0.05 + 1 / sqrt(n_quotes + 1)"
        ),
        build_signal_struct("'late'", "delay", 1, "0.3 + 4 / sqrt(n_quotes + 1)"),
    ]
    return daily_signals.selectExpr(
        *FEED_KEYS,
        "quote_date",
        "usual_n",
        "holiday_likelihood",
        f"inline(array({', '.join(structs)}))",
    )
