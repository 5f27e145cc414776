"""Forecast each feed's instrument count for upcoming weekdays.

Counts stay flat for long periods, undergo level shifts, drop to zero on holidays, and show weekly
seasonality for some funds. Medians are robust to these patterns, so each feed uses whichever of a
few median forecasters performs best in backtests on its own history.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedgauge.functions.dates import Period
from feedgauge.functions.sql import exprs, literal
from feedgauge.schemas import FEED_KEYS


@dataclass(frozen=True)
class Forecaster:
    """Predicts the median of the last ``n_values`` weekday counts.

    With ``same_weekday``, only counts from the target's day of the week are used.
    """

    n_values: int
    same_weekday: bool

    def predict(self, n_known: str, step: str) -> str:
        """Build SQL to forecast weekday ``step`` after the first ``n_known`` values of ``history``."""
        stride = 5 if self.same_weekday else 1
        last_index = f"{n_known} - {stride} + {step} % {stride}"
        values = ", ".join(
            f"get(history, {last_index} - {stride * n})" for n in range(self.n_values)
        )
        return f"coalesce(sort_array(array({values}))[{self.n_values // 2}], 0)"


# Window sizes are odd so that the median is an observed value. Ties go to the earlier entry.
FORECASTERS = (
    Forecaster(9, same_weekday=False),
    Forecaster(21, same_weekday=False),
    Forecaster(5, same_weekday=True),
    Forecaster(9, same_weekday=True),
    Forecaster(3, same_weekday=False),
)


def forecast_counts(
    series: DataFrame, horizon: Period, n_backtests: int = 10
) -> DataFrame:
    """Return the rows within ``horizon``, with a ``forecast`` based only on data before it.

    ``series`` must have ``n_instruments`` for every feed and weekday. Each forecaster is evaluated
    on ``n_backtests`` earlier horizons of the same length, and the one with the lowest absolute
    error is selected.
    """
    before_horizon = f"quote_date < {literal(horizon.start)}"
    feeds = (
        series.groupBy(*FEED_KEYS)
        .agg(
            *exprs(
                f"{_collect_counts_sql(before_horizon)}.n_instruments AS history",
                f"{_collect_counts_sql(horizon.contains('quote_date'))} AS ahead",
            )
        )
        .where("array_max(history) > 0")
    )
    when_clauses = " ".join(
        f"WHEN {index} THEN {forecaster.predict('size(history)', 'step')}"
        for index, forecaster in enumerate(FORECASTERS, start=1)
    )
    return (
        feeds.join(
            _select_best_forecaster(feeds, len(horizon.weekdays()), n_backtests),
            list(FEED_KEYS),
        )
        .selectExpr("*", "posexplode(ahead) AS (step, cell)")
        .selectExpr(
            *FEED_KEYS,
            "cell.*",
            f"CAST(CASE choice {when_clauses} END AS double) AS forecast",
        )
    )


def _collect_counts_sql(condition: str) -> str:
    """Build a SQL aggregate collecting the dates and counts matching ``condition``, in date order."""
    return f"sort_array(collect_list(IF({condition}, struct(quote_date, n_instruments), NULL)))"


def _select_best_forecaster(
    feeds: DataFrame, n_steps: int, n_backtests: int
) -> DataFrame:
    """Return each feed's ``choice``: the 1-based index of the forecaster with the lowest error."""
    error_exprs = [
        f"sum(abs(get(history, n_known + step) - {forecaster.predict('n_known', 'step')}))"
        for forecaster in FORECASTERS
    ]
    return (
        feeds.selectExpr(
            *FEED_KEYS, "history", f"explode(sequence(1, {n_backtests})) AS backtest"
        )
        .selectExpr(
            "*",
            f"size(history) - backtest * {n_steps} AS n_known",
            f"explode(sequence(0, {n_steps - 1})) AS step",
        )
        .groupBy(*FEED_KEYS)
        .agg(*exprs(f"array({', '.join(error_exprs)}) AS errors"))
        .selectExpr(
            *FEED_KEYS,
            "coalesce(array_position(errors, array_min(errors)), 1) AS choice",
        )
    )
