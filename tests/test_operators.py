"""Test the generic operators against brute-force implementations on small random inputs."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pandas as pd
import pytest

from feedgauge.functions.dates import Period
from feedgauge.functions.sql import exprs, literal
from feedgauge.operators import calendars, day_sets, graphs, histograms
from feedgauge.operators.frames import range_partition_evenly
from feedgauge.operators.lookup import lookup_join
from feedgauge.operators.overlap import compute_exchange_overlaps
from feedgauge.operators.sequences import with_nearest_value
from feedgauge.sources.local import create_local_dataframe
from tests.builders import collect_sorted_rows


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def get_partition_sizes(df) -> list[int]:
    return [
        size for _, size in df.groupBy(*exprs("spark_partition_id()")).count().collect()
    ]


def test_sql_literals_round_trip_quotes_and_backslashes(spark):
    values = [
        "it's",
        "a\\",
        "\\'; --",
        "tab\there",
        "${env:HOME}",
        date(2024, 2, 29),
        -(2**63),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_day_sets_round_trip_distinct_days(spark, rng):
    days_around_epoch = Period(date(1969, 6, 1), date(1970, 8, 1)).days()
    rows = [(rng.randrange(3), rng.choice(days_around_epoch)) for _ in range(400)]
    rows += [(9, date(2024, 1, 1) + timedelta(n)) for n in range(130)]
    packed_df = day_sets.pack_days(
        create_local_dataframe(spark, rows, "key int, quote_date date"), ["key"]
    )

    distinct_rows = sorted(set(rows))
    assert collect_sorted_rows(day_sets.unpack_days(packed_df)) == distinct_rows
    assert collect_sorted_rows(day_sets.unpack_with_next_date(packed_df, ["key"])) == [
        (
            key,
            day,
            min((d for k, d in distinct_rows if k == key and d > day), default=None),
        )
        for key, day in distinct_rows
    ]


def test_keeps_min_value_per_key_and_day(spark, rng):
    march_days = Period(date(2024, 3, 1), date(2024, 3, 31)).days()
    rows = [
        (rng.randrange(3), rng.randrange(4), rng.choice(march_days)) for _ in range(200)
    ]
    df = create_local_dataframe(spark, rows, "key int, value int, quote_date date")
    result_df = day_sets.keep_min_value_per_day(
        day_sets.pack_days(df, ["key", "value"]), ["key"], "value"
    )
    min_values = {(key, day): value for key, value, day in sorted(rows, reverse=True)}
    assert collect_sorted_rows(day_sets.unpack_days(result_df)) == sorted(
        (k, v, d) for (k, d), v in min_values.items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_lookup_join_matches_standard_join(spark, set_conf, rng, how, threshold):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = [rng.choice([1, 1, None, rng.randrange(50)]) for _ in range(500)]
    df = create_local_dataframe(spark, enumerate(keys), "n int, key bigint")
    lookup_df = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (None, "c"), (7, "d")], "key int, text string"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_mitigates_skew_when_table_is_too_large_to_broadcast(
    spark, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1k")
    set_conf("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(80_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    joined_df = lookup_join(skewed_df, spark.range(80_000).toDF("key"), ["key"])
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert max(get_partition_sizes(joined_df)) < 25_000


def test_range_partition_evenly_splits_skewed_key(spark):
    skewed_df = spark.range(80_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 50) AS key"
    )
    assert max(get_partition_sizes(range_partition_evenly(skewed_df, ["key"]))) < 15_000


@pytest.mark.parametrize("ahead", [False, True])
def test_nearest_value_propagates_across_empty_blocks(spark, rng, ahead):
    rows = [
        (key, n, n if rng.random() < 0.1 else None)
        for key in "ab"
        for n in range(0, 300, 2)
    ]
    df = create_local_dataframe(spark, rows, "key string, n int, value int")
    result_df = with_nearest_value(
        df, "value", "nearest", keys=["key"], order=["n"], block="n DIV 8", ahead=ahead
    )

    def find_nearest(key, n):
        values = [
            v
            for k, _, v in rows
            if k == key and v not in (None, n) and (v > n) == ahead
        ]
        return min(values, key=lambda value: abs(value - n), default=None)

    assert collect_sorted_rows(result_df, "key", "n", "nearest") == [
        (k, n, find_nearest(k, n)) for k, n, _ in rows
    ]


def test_histogram_quantiles_are_exact(spark, rng):
    groups = {
        size: sorted(rng.randint(-5, 20) for _ in range(size))
        for size in (1, 2, 20, 41)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_dataframe(spark, rows, "key int, v int")
    df = histograms.build_cumulative_histogram(df, ["key"], "v")
    result_df = df.groupBy("key").agg(
        *exprs(histograms.median_sql("v"), histograms.quantile_sql("v", 95))
    )
    assert collect_sorted_rows(result_df) == [
        (size, statistics.median(values), values[-(-95 * size // 100) - 1])
        for size, values in groups.items()
    ]


def test_resolves_long_chains_to_terminal_node(spark):
    edges_df = create_local_dataframe(
        spark, [(n, n + 1) for n in range(40)], "node bigint, target bigint"
    )
    assert collect_sorted_rows(graphs.resolve_chains(edges_df)) == [
        (n, n + 1, 40, 40 - n) for n in range(40)
    ]


def test_finds_connected_components_on_long_shuffled_paths(spark, rng):
    nodes = rng.sample(range(-60, 60), 120)
    paths = [nodes[:100], nodes[100:118], nodes[118:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    components_df = graphs.find_connected_components(
        create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(path)) for path in paths for node in path
    )


def test_exchange_overlaps_match_set_intersections(spark, rng):
    item_sets = {
        code: {0, *rng.sample(range(60), rng.randrange(12))}
        for code in range(-3, 200, 9)
    }
    item_sets[2**40] = {99}
    rows = [(code, item) for code, items in item_sets.items() for item in items]
    overlaps_df = compute_exchange_overlaps(
        create_local_dataframe(spark, rows, "exchange_code bigint, item int"), "item"
    )
    assert collect_sorted_rows(overlaps_df) == [
        (a, b, len(item_sets[a]), len(item_sets[b]), len(item_sets[a] & item_sets[b]))
        for a, b in combinations(sorted(item_sets), 2)
        if item_sets[a] & item_sets[b]
    ]


def test_periodic_calendars_match_pandas(spark):
    aliases = {"day": "D", "business_day": "B", "week": "W"}
    for unit in ("month", "quarter", "year"):
        for boundary in ("start", "end"):
            aliases[f"{unit}_{boundary}"] = (unit[0] + boundary[0]).upper()
            aliases[f"business_{unit}_{boundary}"] = "B" + aliases[f"{unit}_{boundary}"]
    period = Period(date(2021, 1, 2), date(2024, 6, 29))
    assert collect_sorted_rows(
        calendars.build_periodic_calendar(spark, period)
    ) == sorted(
        (name, timestamp.date())
        for name, alias in aliases.items()
        for timestamp in pd.date_range(period.start, period.end, freq=alias)
    )
    with pytest.raises(ValueError, match="fortnight"):
        calendars.build_periodic_calendar(spark, period, ["fortnight"])


def test_business_calendar_applies_week_mask_and_is_empty_for_reversed_period(spark):
    period = Period(date(2024, 6, 1), date(2024, 6, 14))
    days = collect_sorted_rows(
        calendars.build_business_calendar(spark, period, ["Sun", "Thu"])
    )
    assert Counter(day.weekday() for (day,) in days) == {6: 2, 3: 2}
    assert calendars.build_business_calendar(spark, period).count() == 10
    assert calendars.build_business_calendar(
        spark, Period(period.end, period.start)
    ).isEmpty()
