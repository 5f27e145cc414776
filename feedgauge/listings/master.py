"""Measure price coverage against the instrument master rather than per feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period
from feedgauge.functions.pricing import is_priced
from feedgauge.functions.sql import exprs
from feedgauge.schemas import ASSET_CLASSES


def compute_coverage_by_type(
    quotes: DataFrame, instruments: DataFrame, period: Period
) -> DataFrame:
    """Count codes per instrument type: listed, priced in each asset class, and unpriced."""
    priced_instruments = (
        quotes.where(f"{period.contains('date_cotation')} AND {is_priced()}")
        .groupBy(F.expr("identifiant AS code_valoren"))
        .agg(
            *exprs(
                "count(*) AS n_quotes",
                *(
                    f"bool_or(asset_class = '{name}') AS in_{name}"
                    for name in ASSET_CLASSES
                ),
            )
        )
    )
    return (
        instruments.where("code_valoren IS NOT NULL")
        .select("instrument_type", "code_valoren")
        .distinct()
        .join(priced_instruments, "code_valoren", "left")
        .groupBy("instrument_type")
        .agg(
            *exprs(
                "count(*) AS n_listed",
                *(f"count_if(in_{name}) AS n_in_{name}" for name in ASSET_CLASSES),
                "count_if(n_quotes IS NULL) AS n_unpriced",
                "count(n_quotes) / count(*) AS priced_share",
            )
        )
    )
