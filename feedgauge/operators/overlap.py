"""Exact overlaps between the item sets of exchanges, computed without a self-join."""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.sources.local import create_local_dataframe
from feedgauge.storage.workspace import checkpoint

_ALL_EXCHANGES_SENTINEL = 2**31 - 1


def compute_exchange_overlaps(memberships: DataFrame, item_col: str) -> DataFrame:
    """For distinct rows ``(exchange_code, item)``, each pair of exchanges that shares an item.

    Returns ``exchange_a < exchange_b``, their set sizes ``n_a`` and ``n_b``, and ``n_shared``.

    Items held by the same exchanges collapse into one weighted sparse vector. Summing the vectors
    that an exchange occurs in gives its overlap with every other exchange, so the only pairs that
    ever become rows are those of the result. A vector has one slot per exchange, and that number
    does not grow with the items.
    """
    exchange_sets = checkpoint(
        memberships.groupBy(item_col)
        .agg(F.expr("sort_array(collect_list(CAST(exchange_code AS string))) AS codes"))
        .groupBy("codes")
        .agg(F.expr("CAST(count(*) AS double) AS weight"))
    )
    vectorizer = CountVectorizer(
        inputCol="codes", outputCol="slots", vocabSize=_ALL_EXCHANGES_SENTINEL
    )
    vectorizer_model = vectorizer.fit(exchange_sets)
    exchange_index = create_local_dataframe(
        memberships.sparkSession,
        [(index, int(code)) for index, code in enumerate(vectorizer_model.vocabulary)],
        "slot int, exchange_b bigint",
    )
    overlaps = (
        vectorizer_model.transform(exchange_sets)
        .selectExpr(
            "explode(CAST(codes AS array<bigint>)) AS exchange_a", "slots", "weight"
        )
        .groupBy("exchange_a")
        .agg(
            vector_to_array(Summarizer.sum(F.col("slots"), F.col("weight"))).alias(
                "totals"
            )
        )
        .selectExpr("exchange_a", "posexplode(totals) AS (slot, total)")
        .where("total > 0")
        .selectExpr("exchange_a", "slot", "CAST(rint(total) AS bigint) AS n_shared")
        .join(exchange_index, "slot")
    )
    # An exchange's largest overlap is with itself, so the maximum is its set size.
    return overlaps.selectExpr(
        "exchange_a",
        "exchange_b",
        "max(n_shared) OVER (PARTITION BY exchange_a) AS n_a",
        "max(n_shared) OVER (PARTITION BY exchange_b) AS n_b",
        "n_shared",
    ).where("exchange_a < exchange_b")
