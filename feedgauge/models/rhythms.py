"""Clustering of listings by the days of the week on which they are priced."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.dates import Period, is_weekday
from feedgauge.functions.sql import exprs, map_column_values
from feedgauge.operators.calendars import DAY_NAMES
from feedgauge.operators.day_sets import pack_days, unpack_days
from feedgauge.plans.quotes import priced_quotes
from feedgauge.schemas import LISTING_KEYS
from feedgauge.session import run_in_parallel
from feedgauge.storage.workspace import checkpoint

RATE_COLUMNS = tuple(f"rate_{name.lower()}" for name in DAY_NAMES[:5])


def compute_weekday_rates(quotes: DataFrame, period: Period) -> DataFrame:
    """Compute the fraction of each listing's weeks in which each weekday had a price."""
    weekday_quotes = priced_quotes(quotes, period).where(is_weekday("quote_date"))
    n_weeks = "(datediff(max(quote_date), trunc(min(quote_date), 'week')) DIV 7 + 1)"
    rate_exprs = [
        f"count_if(weekday(quote_date) = {weekday}) / {n_weeks} AS {name}"
        for weekday, name in enumerate(RATE_COLUMNS)
    ]
    return (
        unpack_days(pack_days(weekday_quotes, LISTING_KEYS))
        .groupBy(*LISTING_KEYS)
        .agg(*exprs(*rate_exprs))
    )


def cluster_weekly_patterns(
    rates: DataFrame, n_clusters: int = 5, n_starts: int = 3
) -> DataFrame:
    """Add ``cluster_id`` from the lowest-cost k-means run. Cluster 0 is the least often priced."""
    features = array_to_vector(F.expr(f"array({', '.join(RATE_COLUMNS)})"))
    features_df = checkpoint(rates).withColumn("features", features)
    if features_df.isEmpty():
        return rates.withColumn("cluster_id", F.lit(0))

    def fit(seed: int):
        return KMeans(k=n_clusters, seed=seed, tol=1e-2).fit(features_df)

    models = run_in_parallel(rates.sparkSession, fit, range(n_starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_sums = [centroid.sum() for centroid in best_model.clusterCenters()]
    sorted_ids = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    cluster_id_sql = map_column_values(
        "prediction", {old_id: new_id for new_id, old_id in enumerate(sorted_ids)}
    )
    return best_model.transform(features_df).selectExpr(
        *rates.columns, f"{cluster_id_sql} AS cluster_id"
    )
