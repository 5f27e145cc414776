"""Boundary tests for the feed, listing and audit queries, with hand-computed expected results.

The report date is 2024-06-04, so the one-year window starts on Monday 2023-06-05 and has 262
weekdays, and the daily window starts on Monday 2024-05-20.
"""

import math
from collections.abc import Callable, Iterable
from datetime import date

import pytest

from feedgauge.audits import queries as audits
from feedgauge.defaults import REPORT_DATE
from feedgauge.feeds import queries as feeds
from feedgauge.functions.dates import daily_window, monthly_window
from feedgauge.listings import queries as listings
from feedgauge.reports.history import count_by_point_in_time_type
from feedgauge.sources.local import create_local_dataframe
from tests.builders import (
    day,
    make_dataframe,
    make_quote,
    collect_sorted_rows,
    write_store,
)

WEEKDAYS = monthly_window(REPORT_DATE).weekdays()


def make_daily_quotes(
    dates: Iterable, instruments: Iterable[int] = (1,), place: int = 10
) -> list[dict]:
    return [
        make_quote(quote_date, instrument, place)
        for quote_date in dates
        for instrument in instruments
    ]


def closing(dated: str | date, close: float | None, **others) -> dict:
    return make_quote(dated, prices={"cours_cloture_trade": close}, **others)


@pytest.fixture
def result(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a helper that writes rows to a store, runs a query and collects the given columns."""

    def run_query(
        query: Callable, quotes: list[dict], columns: str, **tables
    ) -> list[tuple]:
        store = write_store(tmp_path, quotes=quotes, **tables)
        return collect_sorted_rows(query(spark, store), *columns.split())

    return run_query


def test_weekend_only_feed_has_zero_coverage_on_all_weekdays(result):
    actual = result(
        feeds.calendar_aligned_coverage,
        make_daily_quotes(["2024-06-01"]),
        "quote_date n_instruments",
    )
    assert actual == [(weekday, 0) for weekday in WEEKDAYS] and len(actual) == 262


def test_exchange_appearances_ignore_quotes_before_window(result):
    quotes = make_daily_quotes(["2023-06-04", "2023-08-31", "2024-06-01"])
    assert result(feeds.exchange_appearances, quotes, "month event") == [
        (day("2023-08-01"), "appeared"),
        (day("2023-09-01"), "disappeared"),
        (day("2024-06-01"), "returned"),
    ]


def test_weekend_quote_does_not_end_outage(result):
    quotes = make_daily_quotes(["2024-05-23"], [1, 2]) + make_daily_quotes(
        ["2024-05-25", "2024-05-28"]
    )
    assert result(
        feeds.feed_outage_spells, quotes, "first_day n_weekdays n_before ongoing"
    ) == [
        (day("2024-05-24"), 2, 2, False),
        (day("2024-05-29"), 5, 1, True),
    ]


def test_coverage_at_exactly_half_of_baseline_does_not_alert(result):
    quotes = (
        make_daily_quotes(WEEKDAYS[:-2], range(4))
        + make_daily_quotes(WEEKDAYS[-2:-1], [0, 1])
        + make_daily_quotes(WEEKDAYS[-1:])
    )
    actual = result(feeds.coverage_drop_alerts, quotes, "quote_date baseline ratio")
    assert actual == [(REPORT_DATE, 4.0, 0.25)]


def test_level_shift_requires_ten_trailing_days_and_skips_constant_feeds(result):
    quotes = make_daily_quotes(WEEKDAYS[-5:], [1, 2]) + make_daily_quotes(
        WEEKDAYS, place=20
    )
    actual = result(
        feeds.coverage_level_shifts, quotes, "shift_date mean_before mean_after"
    )
    assert actual == [(WEEKDAYS[-10], 0.0, 1.0)]


def test_rolling_window_includes_quote_for_sixteen_days(result):
    quotes = (
        make_daily_quotes(["2023-05-20"], [3])
        + make_daily_quotes(["2023-05-21"], [1, 2])
        + make_daily_quotes(["2023-05-22"])
    )
    assert result(
        feeds.rolling_coverage, quotes, "window_end n_instruments n_days"
    ) == [
        (day("2023-06-05"), 2, 2),
        (day("2023-06-06"), 1, 1),
    ]


def test_median_polish_is_robust_to_single_outlier(result):
    quotes = [
        row
        for n in (1, 2, 4)
        for row in make_daily_quotes(WEEKDAYS[:3], range(n), place=n)
    ][:-3]
    actual = result(
        feeds.coverage_median_polish, quotes, "exchange_code quote_date ratio"
    )
    assert [ratio for _, _, ratio in actual] == pytest.approx([1] * 8 + [0.25])


def test_day_without_quotes_is_classified_using_active_exchanges_in_same_country(
    result,
):
    priced_days = {1: [0, 4], 2: [0, 1, 4], 3: [0, 1, 2, 4]}
    quotes = [
        make_quote(WEEKDAYS[i], 1, exchange)
        for exchange, day_indices in priced_days.items()
        for i in day_indices
    ]
    exchanges = [(1, 7, "One"), (2, 7, "Two"), (3, None, "Three")]
    columns = "silent_date exchange_code verdict"
    assert result(feeds.holiday_or_outage, quotes, columns, exchanges=exchanges) == [
        (WEEKDAYS[1], 1, "outage"),
        *((WEEKDAYS[2], exchange, "holiday") for exchange in (1, 2)),
        *((WEEKDAYS[3], exchange, "global") for exchange in (1, 2, 3)),
    ]


def test_co_outage_groups_link_exchanges_sharing_two_of_five_days_but_not_two_of_six(
    result,
):
    outage_days = {
        1: {0, 1, 2},
        2: {1, 2, 3, 4},
        3: {3, 4, 5},
        4: {4, 5, 6, 7, 8},
        5: range(66),
    }
    quotes = [
        make_quote(weekday, 1, exchange)
        for exchange, day_indices in outage_days.items()
        for i, weekday in enumerate(WEEKDAYS)
        if i not in day_indices
    ]
    actual = result(feeds.co_outage_groups, quotes, "exchange_code group_id group_size")
    assert actual == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_migration_counts_up_to_thirty_days_after_exchange_closure(result):
    closed_exchange_quotes = (
        make_daily_quotes(["2024-01-01"], [1, 2, 3])
        + make_daily_quotes(["2023-12-02"], [4])
        + make_daily_quotes(["2023-12-01"], [5])
    )
    arrival_dates = {1: "2024-01-31", 2: "2024-02-01", 3: "2024-01-01", 5: "2024-01-02"}
    quotes = closed_exchange_quotes + [
        make_quote(quote_date, instrument, 20)
        for instrument, quote_date in arrival_dates.items()
    ]
    actual = result(
        feeds.exchange_migrations, quotes, "to_exchange n_leavers n_moved share"
    )
    assert actual == [(20, 4, 1, 0.25)]


def test_exchange_is_successor_at_half_migration_share_but_not_one_third(result):
    quotes = [
        *make_daily_quotes(["2023-07-01"], [1, 2], place=1),
        *make_daily_quotes(["2023-07-21"], [1], place=2),
        *make_daily_quotes(["2023-08-10"], [1, 3, 4], place=3),
        *make_daily_quotes(["2023-08-30"], [1], place=4),
    ]
    actual = result(
        feeds.exchange_succession_chains, quotes, "exchange_code final_exchange n_hops"
    )
    assert actual == [(1, 3, 2), (2, 3, 1)]


def test_overlap_deduplicates_instruments_across_classes(result):
    quotes = (
        make_daily_quotes(WEEKDAYS[:2], [1, 2])
        + make_daily_quotes(WEEKDAYS[:1], [2, 3, 4], 20)
        + make_daily_quotes(WEEKDAYS[:1], [9], 30)
    )
    quotes.append(make_quote(WEEKDAYS[0], 2, 20, "fonds"))
    actual = result(
        feeds.cross_listing_overlap, quotes, "exchange_b n_a n_b n_shared jaccard"
    )
    assert actual == [(20, 2, 3, 1, 0.25)]


def test_primary_exchange_tie_is_broken_by_lowest_code(result):
    quotes = make_daily_quotes(WEEKDAYS[:2]) + make_daily_quotes(
        WEEKDAYS[1:3], [1, 2], place=20
    )
    actual = result(
        feeds.sole_source_exposure, quotes, "exchange_code n_primary n_sole n_sole_days"
    )
    assert actual == [(10, 1, 0, 1), (20, 1, 1, 3)]


def test_listing_is_reported_missing_after_five_priced_weekdays_but_not_four(result):
    prior_weekdays = WEEKDAYS[-6:-1]
    quotes = (
        make_daily_quotes(prior_weekdays, [1, 2, 3])
        + make_daily_quotes(prior_weekdays[1:], [4])
        + make_daily_quotes(prior_weekdays, [5], place=20)
    )
    quotes += [make_quote(REPORT_DATE, 1), make_quote(REPORT_DATE, 2, prices={})]
    actual = result(listings.missing_instruments, quotes, "instrument_id reason")
    assert actual == [(2, "unpriced"), (3, "absent"), (5, "feed_silent")]


def test_listing_is_stale_when_last_priced_before_window(result):
    quotes = make_daily_quotes(["2024-05-19", "2024-06-05"]) + make_daily_quotes(
        ["2024-05-20"], [2]
    )
    columns = "instrument_id days_stale feed_alive priced_elsewhere"
    assert result(listings.stale_listings, quotes, columns) == [(1, 16, True, False)]


def test_churn_distinguishes_returned_from_new_instruments(result):
    quotes = (
        make_daily_quotes(["2024-04-30"], [1, 2])
        + make_daily_quotes(["2024-05-01"], [2])
        + make_daily_quotes(["2024-06-01"], [1, 3])
    )
    columns = "month n_kept n_new n_returned n_lost"
    assert result(listings.monthly_instrument_churn, quotes, columns) == [
        (day("2024-04-01"), 0, 2, 0, 0),
        (day("2024-05-01"), 1, 0, 0, 1),
        (day("2024-06-01"), 0, 1, 1, 1),
    ]


def test_listing_completeness_counts_only_active_feed_days(result):
    quotes = make_daily_quotes([WEEKDAYS[0], WEEKDAYS[200]]) + make_daily_quotes(
        [WEEKDAYS[1], WEEKDAYS[100]], [2]
    )
    columns = "instrument_id n_expected completeness longest_gap"
    actual = result(listings.listing_completeness, quotes, columns)
    assert actual == [(1, 4, 0.5, 2), (2, 2, 1.0, 0)]


def test_one_long_gap_in_ten_affects_only_p99(result):
    quotes = make_daily_quotes([date(2024, 1, n) for n in [*range(1, 11), 10, 30]])
    columns = "n_gaps gap_p50 gap_p90 gap_p99"
    assert result(listings.approx_quote_gap_quantiles, quotes, columns) == [
        (10, 1, 1, 20)
    ]


def test_five_equal_closes_form_frozen_run_ignoring_null_and_nan(result):
    closes = [2.0] * 4 + [3.0, 3.0, math.nan, None, 3.0, 3.0, 3.0]
    quotes = list(map(closing, WEEKDAYS, closes))
    actual = result(
        listings.frozen_price_runs, quotes, "first_date last_date n_dates close_price"
    )
    assert actual == [(WEEKDAYS[4], WEEKDAYS[10], 5, 3.0)]


def test_instrument_with_two_types_is_counted_under_both(result):
    quotes = [make_quote("2023-06-05", 1, None, "fonds"), make_quote("2023-06-04", 2)]
    master = [(1, 2), (1, None), (2, 2), (2, 2), (None, 7)]
    columns = "instrument_type n_listed n_in_fonds n_unpriced priced_share"
    actual = result(
        listings.master_coverage_by_type, quotes, columns, instruments=master
    )
    assert actual == [(None, 1, 1, 0, 1.0), (2, 2, 1, 1, 0.5)]


def test_close_is_forward_filled_for_fifteen_days_and_never_backfilled(result):
    quotes = [
        closing("2023-05-22", 1.0),
        closing("2024-06-01", 9.0),
        closing("2024-06-01", 2.0, loaded="2024-06-03"),
        *(
            closing("2024-06-03", invalid_close)
            for invalid_close in (0.0, math.nan, math.inf)
        ),
    ]
    assert result(
        listings.weekday_price_panel, quotes, "panel_date close_price age_days"
    ) == [
        (day("2023-06-05"), 1.0, 14),
        (day("2023-06-06"), 1.0, 15),
        (day("2024-06-03"), 2.0, 2),
        (day("2024-06-04"), 2.0, 3),
    ]


def test_rejected_quote_is_counted_only_under_first_failed_check(result):
    quotes = {
        "no_date": make_quote(None, None),
        "weekend": make_quote("2024-06-01", None),
        "no_id": make_quote(REPORT_DATE, None, prices={}),
        "unpriced": make_quote(REPORT_DATE, 9, prices={"best_bid": 1.0}),
        "unknown_instrument": make_quote(REPORT_DATE, 9, None),
        "other_type": make_quote(REPORT_DATE, 1, None, "fonds"),
        "unknown_exchange": make_quote(REPORT_DATE, 1, 30),
        "unknown_country": make_quote(REPORT_DATE, 1, 20),
        "counted": make_quote(REPORT_DATE, 1, 10),
    }
    lookups = {
        "instruments": [(1, 2), (1, 2), (1, 7)],
        "exchanges": [
            (10, 1, "A"),
            (10, 1, "B"),
            (20, 2, "C"),
            (20, 1, None),
            (30, 1, None),
        ],
        "countries": [(1, "France"), (2, None)],
    }
    actual = result(
        audits.quote_rejection_funnel, [*quotes.values()], "outcome n_rows", **lookups
    )
    assert actual == [(outcome, 1) for outcome in sorted(quotes)]


def test_duplicate_and_null_lookup_values_do_not_make_key_ambiguous(result):
    lookups = {
        "instruments": [(1, 2), (1, 2), (1, None), (2, 2), (2, 7), (3, None)],
        "exchanges": [(10, 1, "Paris"), (10, 1, "Paris ")],
    }
    quotes = make_daily_quotes([REPORT_DATE], [1, 2, 3, 4])
    assert result(
        audits.unmatched_quote_keys, quotes, "code problem n_rows", **lookups
    ) == [
        (2, "ambiguous", 1),
        (3, "incomplete", 1),
        (4, "unknown", 1),
        (10, "ambiguous", 4),
    ]


def test_fill_rate_counts_zero_and_nan_as_populated(result):
    quotes = [closing(REPORT_DATE, close) for close in (0.0, math.nan, None, None)]
    actual = result(audits.price_field_fill_rates, quotes, "fill_rate field")
    assert [rate for rate, _ in actual] == [0] * 16 + [0.5]
    assert actual[-1][1] == "cours_cloture_trade"


def test_bid_and_ask_in_separate_rows_do_not_form_price_pair(result):
    bid, ask = {"best_bid": 1.0}, {"best_ask": 1.0}
    rows = [(1, bid), (1, ask), (1, None), (2, bid | ask), (2, None)]
    quotes = [
        make_quote(REPORT_DATE, instrument, prices=prices)
        for instrument, prices in rows
    ]
    actual = result(audits.price_rule_attribution, quotes, "price_group n_days n_only")
    assert actual == [("best_pair", 1, 0), ("core", 2, 1)]


def test_locked_and_nan_pairs_are_not_flagged_as_crossed(result):
    pairs = [(1.0, 1.0), (math.nan, 1.0), (1.0, 0.0)]
    quotes = [
        make_quote(REPORT_DATE, prices={"best_bid": bid, "best_ask": ask})
        for bid, ask in pairs
    ]
    actual = result(audits.suspect_price_audit, quotes, "problem n_rows")
    assert actual == [("crossed_pair", 1), ("non_positive", 1), ("not_a_number", 1)]


def test_duplicate_audit_treats_nans_as_equal_and_null_vs_value_as_conflict(result):
    quotes = [
        *(
            closing("2024-06-03", math.nan, continent=name)
            for name in ("europe", "asie", "asie")
        ),
        *(closing("2024-06-04", close) for close in (1.0, None)),
        closing("2024-06-05", 1.0),
    ]
    columns = "n_keys n_repeated n_surplus_rows n_conflicting n_cross_shard"
    assert result(audits.duplicate_quote_audit, quotes, columns) == [(3, 2, 3, 1, 1)]


def test_quote_loaded_fifteen_days_late_is_not_counted_as_missed(result):
    quotes = [make_quote("2024-05-02", loaded=date(2024, 5, n)) for n in (1, 2, 17, 18)]
    actual = result(
        audits.late_quote_profile, quotes, "n_early n_missed lag_p50 lag_p95 lag_max"
    )
    assert actual == [(1, 1, 0, 16, 16)]


def test_usual_continent_tie_is_broken_alphabetically(result):
    quotes = [make_quote(REPORT_DATE, continent=name) for name in ("europe", "asie")]
    actual = result(audits.misrouted_quotes, quotes, "continent usual_continent share")
    assert actual == [("europe", "asie", 0.5)]


def test_type_change_takes_effect_on_valid_from_date(spark):
    quotes = make_dataframe(
        spark, "quotes", make_daily_quotes(["2024-05-30", "2024-05-31", "2024-06-03"])
    )
    periods = [(1, day("2024-05-31"), 7), (1, day("2024-06-03"), 2)]
    history = create_local_dataframe(
        spark, periods, "code_valoren long, valid_from date, instrument_type int"
    )
    master = make_dataframe(spark, "instruments", [(1, 2)])
    counts = count_by_point_in_time_type(
        quotes, master, history, daily_window(REPORT_DATE)
    )
    assert [
        n for _, n in collect_sorted_rows(counts, "quote_date", "n_by_history")
    ] == [1, 0, 1]
