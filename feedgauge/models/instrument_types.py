"""Predict an instrument's type from its quoting patterns."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import is_weekday
from feedgauge.functions.pricing import DAILY_RULE
from feedgauge.functions.sql import any_present, exprs, is_in, map_column_values
from feedgauge.schemas import INSTRUMENT_TYPES

# The model's labels are indices into these two lists.
_CLASSES = sorted(INSTRUMENT_TYPES, key=INSTRUMENT_TYPES.get)
_TYPES = [INSTRUMENT_TYPES[name] for name in _CLASSES]

# Each feature is the fraction of an instrument's quotes that meet a condition.
_FEATURES = {
    **{f"in_{name}": f"asset_class = '{name}'" for name in _CLASSES},
    **{f"has_{name}": any_present(*group.fields) for name, group in DAILY_RULE.items()},
    "on_weekday": is_weekday("date_cotation"),
}


def build_quoting_profiles(quotes: DataFrame) -> DataFrame:
    """Build features per ``instrument_id`` from its quotes' asset-class shards and price fields."""
    feature_exprs = [
        f"avg(IF({condition}, 1D, 0D)) AS {name}"
        for name, condition in _FEATURES.items()
    ]
    quotes_with_id = quotes.where("identifiant IS NOT NULL")
    return quotes_with_id.groupBy(F.expr("identifiant AS instrument_id")).agg(
        *exprs(*feature_exprs)
    )


def get_known_types(instruments: DataFrame) -> DataFrame:
    """Return the ``known_type`` of instruments that have exactly one type in the master data.

    Types that no report covers are excluded.
    """
    return (
        instruments.groupBy(F.expr("code_valoren AS instrument_id"))
        .agg(
            *exprs(
                "min(instrument_type) AS known_type", "max(instrument_type) AS other"
            )
        )
        .where(f"known_type = other AND {is_in('known_type', _TYPES)}")
        .drop("other")
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression on profiles labelled with ``known_type``.

    Returns None if there are no examples.
    """
    if examples.isEmpty():
        return None
    label = map_column_values(
        "known_type", {code: index for index, code in enumerate(_TYPES)}
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.02, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        examples.selectExpr(*_FEATURES, f"{label} AS label")
    )


def classify(profiles: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_type`` and ``confidence``.

    Without a model, falls back to the asset-class shard holding the most quotes of each instrument.
    """
    if model is None:
        asset_class_cols = ", ".join(f"in_{name}" for name in _CLASSES)
        scored = profiles.withColumn("chances", F.expr(f"array({asset_class_cols})"))
    else:
        scored = model.transform(profiles).withColumn(
            "chances", vector_to_array("probability")
        )
    argmax = "CAST(array_position(chances, array_max(chances)) AS int)"
    return scored.selectExpr(
        *(name for name in profiles.columns if name not in _FEATURES),
        f"element_at(array({', '.join(map(str, _TYPES))}), {argmax}) AS predicted_type",
        "array_max(chances) AS confidence",
    )
