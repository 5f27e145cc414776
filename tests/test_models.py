"""Test the models against simple baselines on held-out data, and on known synthetic patterns."""

import math
from datetime import date, timedelta

from pyspark.ml import PipelineModel

from feedgauge.defaults import REPORT_DATE
from feedgauge.functions.dates import daily_window, monthly_window
from feedgauge.models import (
    forecast,
    incidents,
    instrument_types,
    lapses,
    queries,
    rhythms,
)
from feedgauge.plans.quotes import build_feed_series
from feedgauge.schemas import FEED_KEYS, LISTING_KEYS
from feedgauge.sources.local import create_local_dataframe
from feedgauge.sources.stores import read_table
from feedgauge.specifications import prepend_shared_definitions
from tests.builders import make_dataframe, make_quote, collect_sorted_rows, write_store
from tests.comparison import assert_tables_equal, run_sql

YEAR = monthly_window(REPORT_DATE)
WINDOW = daily_window(REPORT_DATE)

# Invalid or out-of-range rows that every model must ignore without failing.
EDGE_CASE_QUOTES = [
    make_quote(None, 1, 1),
    make_quote("2024-05-02", None, 1),
    make_quote("2024-05-02", 1, None),
    make_quote("2024-05-21", 1, 1, prices={"best_bid": math.nan}),
    make_quote("1970-01-01", 1, 1),
] * 2


def test_classifier_matches_shard_vote_baseline_and_scores_new_instruments(
    spark, sample_store, tmp_path
):
    model_path = f"{tmp_path}/model"
    result = (
        queries.instrument_type_classifier(spark, sample_store, model_path)
        .toArrow()
        .to_pandas()
    )
    sql = """SELECT instrument_id, mode(class_type) AS vote FROM tested_quotes
        WHERE instrument_id IS NOT NULL GROUP BY ALL"""
    votes = run_sql(prepend_shared_definitions(sql), sample_store).to_pandas()

    assert sorted(result.instrument_id) == sorted(votes.instrument_id)
    assert result.confidence.between(0, 1).all()
    test_set = result[result.role == "test"].merge(votes)
    accuracy = (test_set.predicted_type == test_set.known_type).mean()
    assert (
        len(test_set) >= 50
        and accuracy >= (test_set.vote == test_set.known_type).mean() - 0.05
    )

    new_quote = make_quote("2024-06-03", 1, 1, "fonds", prices={"reference_nav": 1.0})
    profiles_df = instrument_types.build_quoting_profiles(
        make_dataframe(spark, "quotes", [new_quote])
    )
    scored_df = instrument_types.classify(profiles_df, PipelineModel.load(model_path))
    assert collect_sorted_rows(scored_df, "predicted_type") == [(3,)]


def test_classifier_predicts_correct_type_for_quotes_in_wrong_shard(spark, tmp_path):
    price_fields = {2: "best_bid", 3: "reference_nav", 7: "cours_cloture_mid"}
    labels = {code: list(price_fields)[code % 3] for code in range(2, 92)}
    quotes = [
        make_quote("2024-06-03", code, prices={price_fields[label]: 1.0})
        for code, label in labels.items()
    ]
    master_rows = [(code, label) for code, label in labels.items() if code > 5]
    master_rows += [(3, 2), (3, 7), (4, 9), (5, None), (None, 2), (6, None)]
    store_dir = write_store(
        tmp_path, quotes=quotes + EDGE_CASE_QUOTES, instruments=master_rows
    )

    result_df = queries.instrument_type_classifier(spark, store_dir).where(
        "instrument_id > 1"
    )

    assert collect_sorted_rows(
        result_df, "instrument_id", "predicted_type", "role"
    ) == [
        (code, label, "unlabelled" if code <= 5 else "train" if code % 5 else "test")
        for code, label in labels.items()
    ]


def test_forecast_outperforms_per_feed_mean_baseline(spark, sample_store):
    series = (
        build_feed_series(read_table(spark, sample_store, "quotes"), YEAR)
        .toArrow()
        .to_pandas()
    )
    history = series[series.quote_date < WINDOW.start]
    means = (
        history.groupby(list(FEED_KEYS))
        .n_instruments.mean()
        .rename("usual")
        .reset_index()
    )
    result = (
        queries.coverage_forecast(spark, sample_store)
        .toArrow()
        .to_pandas()
        .merge(means)
    )

    assert len(result) == (means.usual > 0).sum() * len(WINDOW.weekdays())
    assert (result.forecast >= 0).all()
    mae = result[["forecast", "usual"]].sub(result.n_instruments, axis=0).abs().mean()
    assert mae.forecast < 0.8 * mae.usual


def test_forecast_learns_seasonality_and_level_shifts_without_leakage(spark):
    def expected_count(code: int, day: date) -> int:
        return (
            8 * (day.weekday() == 4)
            if code == 1
            else 50 if day < date(2024, 4, 1) else 20
        )

    rows = [
        ("fonds", code, day, expected_count(code, day) if day < WINDOW.start else 999)
        for code in (1, 2)
        for day in YEAR.weekdays()
    ]
    schema = "asset_class string, exchange_code bigint, quote_date date, n_instruments bigint"
    result_df = forecast.forecast_counts(
        create_local_dataframe(spark, rows, schema), WINDOW
    )
    assert collect_sorted_rows(
        result_df, "exchange_code", "quote_date", "forecast"
    ) == [
        (code, day, expected_count(code, day))
        for code in (1, 2)
        for day in WINDOW.weekdays()
    ]


def test_lapse_risk_ranks_lapsed_listings_above_active_listings(spark, sample_store):
    result = queries.listing_lapse_risk(spark, sample_store).toArrow()
    sql = """SELECT asset_class, exchange_code, instrument_id,
            max(quote_date) <= '2024-05-05' AS lapsed
        FROM year_quotes WHERE quote_date >= '2024-04-06'
        GROUP BY ALL HAVING min(quote_date) <= '2024-05-05'"""
    assert_tables_equal(
        result.drop_columns("risk"),
        run_sql(prepend_shared_definitions(sql), sample_store),
    )

    risks = result.to_pandas()
    n_lapsed = risks.lapsed.sum()
    n_active = (~risks.lapsed).sum()
    mann_whitney_u = (
        risks.risk.rank()[risks.lapsed].sum() - n_lapsed * (n_lapsed + 1) / 2
    )
    assert (
        risks.risk.between(0, 1).all() and mann_whitney_u / (n_lapsed * n_active) > 0.8
    )


def test_lapse_model_trains_on_full_history(spark):
    cutoff = date(2024, 5, 5)
    # The only training examples are two years old, and three of the four lapsed.
    history = [(2, 720), (2, 690), (3, 720), (4, 720)]
    rows = [
        make_quote(cutoff - timedelta(age), instrument)
        for instrument, age in [(1, 0), *history]
    ]
    ((risk,),) = collect_sorted_rows(
        lapses.predict_lapse_risk(make_dataframe(spark, "quotes", rows), cutoff), "risk"
    )
    assert 0.6 < risk < 0.8


def test_stale_daily_listing_has_higher_risk_than_weekly_listing(spark):
    cutoff = date(2024, 5, 5)

    def make_history(code: int, last_date: date, step_days: int = 1) -> list[dict]:
        return [
            make_quote(last_date - timedelta(age), code)
            for age in range(0, 240, step_days)
        ]

    rows = [
        row
        for n in range(40)
        for row in make_history(100 + n, cutoff - timedelta(33 + 4 * n))
    ]
    rows += [
        row
        for n in range(40)
        for row in make_history(n, REPORT_DATE - timedelta(n % 7), step_days=7)
    ]
    rows += (
        make_history(50, REPORT_DATE)
        + make_history(51, cutoff - timedelta(6))
        + EDGE_CASE_QUOTES
    )

    risks_df = lapses.predict_lapse_risk(make_dataframe(spark, "quotes", rows), cutoff)

    assert risks_df.count() == 42
    assert collect_sorted_rows(risks_df.where("lapsed"), "instrument_id") == [(51,)]
    assert risks_df.sort("risk", ascending=False).first().instrument_id == 51


def test_lapse_risk_ignores_quotes_after_cutoff(spark, sample_store):
    quotes_df = read_table(spark, sample_store, "quotes")
    cutoff = date(2024, 5, 5)
    with_future_df = lapses.predict_lapse_risk(quotes_df, cutoff)
    without_future_df = lapses.predict_lapse_risk(
        quotes_df.where(f"date_cotation <= '{cutoff}'"), cutoff
    )
    assert_tables_equal(
        with_future_df.drop("lapsed").toArrow(),
        without_future_df.drop("lapsed").toArrow(),
    )


def test_weekday_rates_match_sql_and_clusters_explain_most_variance(
    spark, sample_store
):
    result = queries.listing_pattern_clusters(spark, sample_store).toArrow()
    weeks_sql = (
        "(date_diff('week', date_trunc('week', min(quote_date)), max(quote_date)) + 1)"
    )
    rates_sql = ", ".join(
        f"count(DISTINCT quote_date) FILTER (isodow(quote_date) = {n}) / {weeks_sql} AS {name}"
        for n, name in enumerate(rhythms.RATE_COLUMNS, start=1)
    )
    sql = f"""SELECT {", ".join(LISTING_KEYS)}, {rates_sql} FROM year_quotes
        WHERE isodow(quote_date) <= 5 GROUP BY ALL"""
    assert_tables_equal(
        result.drop_columns("cluster_id"),
        run_sql(prepend_shared_definitions(sql), sample_store),
    )

    points = result.to_pandas().set_index("cluster_id")[list(rhythms.RATE_COLUMNS)]
    within_cluster_sse = (
        ((points - points.groupby("cluster_id").transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(points.index) == set(range(5))
    assert within_cluster_sse < 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()


def test_assigns_each_weekly_pattern_to_separate_cluster(spark):
    weekday_patterns = [range(7), [4], [0, 2]]
    rows = [
        make_quote(day, code)
        for code in range(12)
        for day in YEAR.days()[:70]
        if day.weekday() in weekday_patterns[code % 3]
    ]
    rates_df = rhythms.compute_weekday_rates(
        make_dataframe(spark, "quotes", rows * 2 + EDGE_CASE_QUOTES), YEAR
    )

    clusters = set(
        collect_sorted_rows(
            rhythms.cluster_weekly_patterns(rates_df),
            "cluster_id",
            *rhythms.RATE_COLUMNS,
        )
    )

    assert clusters == {(0, 0, 0, 0, 0, 1), (1, 1, 0, 1, 0, 0), (2, 1, 1, 1, 1, 1)}


def test_detects_injected_incidents_and_ranks_them_above_holidays(spark):
    holiday, outage_start, low_coverage_day, late_day, missing_fields_day = (
        date(2024, 5, day) for day in (20, 31, 22, 23, 24)
    )
    full_prices = dict.fromkeys(["cours_cloture_trade", "best_bid", "best_ask"], 1.0)
    rows = [
        make_quote(
            day,
            instrument,
            exchange,
            loaded=date(2024, 6, 1) if (exchange, day) == (3, late_day) else day,
            prices=None if (exchange, day) == (4, missing_fields_day) else full_prices,
        )
        for day in YEAR.weekdays()[-60:]
        for exchange in (1, 2, 3, 4)
        for instrument in range(5 if (exchange, day) == (2, low_coverage_day) else 30)
        if not (day == holiday and exchange <= 2)
        and not (day >= outage_start and exchange == 1)
    ]
    exchanges_df = make_dataframe(
        spark, "exchanges", [(1, 1, "A"), (2, 1, "B"), (3, 2, "C"), (4, 2, "D")]
    )
    quotes_df = make_dataframe(spark, "quotes", rows + EDGE_CASE_QUOTES)

    ranked_df = incidents.rank_incidents(quotes_df, exchanges_df, YEAR, WINDOW)

    assert collect_sorted_rows(
        ranked_df, "incident_rank", "exchange_code", "kind", "first_day", "ongoing"
    ) == [
        (1, 1, "silent", outage_start, True),
        (2, 2, "fewer_instruments", low_coverage_day, False),
        (3, 3, "late", late_day, False),
        (4, 4, "fewer_fields", missing_fields_day, False),
        (5, 1, "silent", holiday, False),
        (6, 2, "silent", holiday, False),
    ]
    assert ranked_df.where("incident_rank = 6").first().holiday_likelihood >= 0.95
