"""Predict the probability that a listing receives no price in the next 30 days.

History is split into 30-day terms, counted back from the cutoff. Each earlier term in which a
listing was priced is a training example, labelled by whether it was priced in the following term.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.sql import exprs, literal, partition_by
from feedgauge.operators.day_sets import pack_days, unpack_days
from feedgauge.plans.quotes import priced_quotes
from feedgauge.schemas import LISTING_KEYS
from feedgauge.storage.workspace import checkpoint

TERM_DAYS = 30

# A listing's activity as of the end of a term. All values are small day counts.
_ACTIVITY_COLUMNS = ("idle_days", "n_days", "n_days_before", "n_days_long_before")

_FEATURES = (
    "ln(1 + idle_days)",
    f"idle_days / {TERM_DAYS}",
    "ln(n_days)",
    "ln(1 + n_days_before)",
    "ln(1 + n_days_long_before)",
    # Expected number of prices missed while idle, given the listing's usual quoting rate.
    f"ln(1 + idle_days * greatest(n_days, n_days_before) / {TERM_DAYS})",
    # Indicator for a one-off quote with no prior history.
    "IF(n_days = 1 AND n_days_before + n_days_long_before = 0, 1, 0)",
)


def predict_lapse_risk(quotes: DataFrame, cutoff: date) -> DataFrame:
    """Return the predicted ``risk`` and actual ``lapsed`` flag of listings priced in the last term.

    Quotes dated after the cutoff are only used to compute ``lapsed``.
    """
    terms = checkpoint(_aggregate_listing_terms(quotes, cutoff))
    # Collapse examples with identical activity into one weighted row to bound the training size.
    examples = checkpoint(
        terms.where("term > 0")
        .groupBy(*_ACTIVITY_COLUMNS)
        .agg(
            *exprs(
                "avg(IF(lapsed, 1D, 0D)) AS label", "CAST(count(*) AS double) AS weight"
            )
        )
    )
    scored = _fit_and_score(terms.where("term = 0"), examples)
    return scored.select(*LISTING_KEYS, "lapsed", "risk")


def _aggregate_listing_terms(quotes: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate activity per listing and priced ``term``, and flag a lapse in the next term."""
    eligible_quotes = priced_quotes(quotes).where(
        f"quote_date <= {literal(cutoff + timedelta(TERM_DAYS))}"
    )
    day_sets = pack_days(eligible_quotes, LISTING_KEYS).repartition(*LISTING_KEYS)
    age = f"datediff({literal(cutoff)}, quote_date)"

    def get_priced_days(term_offset: str) -> str:
        frame = f"ORDER BY term RANGE BETWEEN {term_offset} AND {term_offset}"
        return f"coalesce(max(n_days) OVER ({partition_by(LISTING_KEYS)} {frame}), 0)"

    return (
        unpack_days(day_sets)
        .groupBy(*LISTING_KEYS, F.expr(f"floor({age} / {TERM_DAYS}) AS term"))
        .agg(
            *exprs("count(*) AS n_days", f"min(pmod({age}, {TERM_DAYS})) AS idle_days")
        )
        .selectExpr(
            "*",
            f"{get_priced_days('1 FOLLOWING')} AS n_days_before",
            f"{get_priced_days('2 FOLLOWING')} AS n_days_long_before",
            f"{get_priced_days('1 PRECEDING')} = 0 AS lapsed",
        )
        .where("term >= 0")
    )


def _fit_and_score(listings: DataFrame, examples: DataFrame) -> DataFrame:
    (lapse_rate,) = examples.selectExpr(
        "coalesce(sum(label * weight) / sum(weight), 0)"
    ).first()
    if lapse_rate in (0, 1):
        # A model cannot be fitted on a single class, so use the idle fraction of the term as risk.
        return listings.withColumn("risk", F.expr(f"idle_days / {TERM_DAYS}"))
    features = array_to_vector(
        F.expr(f"CAST(array({', '.join(_FEATURES)}) AS array<double>)")
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="risk",
        regParam=1e-3,
        tol=1e-3,
    )
    model = regression.fit(examples.withColumn("features", features))
    return model.transform(listings.withColumn("features", features))
