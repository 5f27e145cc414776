"""Queries that train and apply the models on the Parquet store in ``data_dir``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import REPORT_DATE
from feedgauge.functions.dates import daily_window, monthly_window
from feedgauge.models import forecast, incidents, instrument_types, lapses, rhythms
from feedgauge.plans.quotes import build_feed_series
from feedgauge.sources.stores import read_table, read_tables
from feedgauge.storage.workspace import checkpoint, new_scratch_path


def instrument_type_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the type of every quoted instrument and save the model for scoring new codes.

    IDs divisible by 5 are held out with the ``test`` role for evaluating the model.
    """
    quotes, instruments = read_tables(spark, data_dir, "quotes", "instruments")
    role = "IF(known_type IS NULL, 'unlabelled', IF(instrument_id % 5 = 0, 'test', 'train'))"
    profiles = checkpoint(
        instrument_types.build_quoting_profiles(quotes)
        .join(instrument_types.get_known_types(instruments), "instrument_id", "left")
        .selectExpr("*", f"{role} AS role")
    )
    model = instrument_types.train(profiles.where("role = 'train'"))
    if model is not None:
        model.save(model_path or new_scratch_path(spark, "type-model"))
    return instrument_types.classify(profiles, model)


def coverage_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return forecast and actual coverage for the daily window, training on the prior year."""
    series = build_feed_series(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )
    return forecast.forecast_counts(series, daily_window(as_of))


def listing_lapse_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each listing's risk of going unpriced as of 30 days ago, with the actual outcome."""
    cutoff = as_of - timedelta(lapses.TERM_DAYS)
    return lapses.predict_lapse_risk(read_table(spark, data_dir, "quotes"), cutoff)


def listing_pattern_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster listings by weekly pricing pattern to avoid false alerts on funds priced weekly."""
    rates = rhythms.compute_weekday_rates(
        read_table(spark, data_dir, "quotes"), monthly_window(as_of)
    )
    return rhythms.cluster_weekly_patterns(rates)


def feed_incident_ranking(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank feed outages, volume drops and delays in the daily window, most severe first."""
    quotes, exchanges = read_tables(spark, data_dir, "quotes", "exchanges")
    return incidents.rank_incidents(
        quotes, exchanges, monthly_window(as_of), daily_window(as_of)
    )
