"""Tests for report rules on hand-written quotes, and for the jobs' output files and logs."""

from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgauge.functions.dates import Period, daily_window, monthly_window
from feedgauge.functions.pricing import get_price_fields
from feedgauge.reports import history, incremental, sketches
from feedgauge.reports.coverage import compute_daily_counts, compute_monthly_counts
from feedgauge.reports.jobs import ReportFailed, run_daily_report, run_monthly_report
from feedgauge.reports.queries import approx_range_coverage
from feedgauge.runlogs.records import compute_stage_durations
from feedgauge.runlogs.summaries import summarise_runs
from feedgauge.schemas import (
    ASSET_CLASSES,
    CONTINENTS,
    CORE_PRICES,
    FUND_FIELDS,
    SHARD_KEYS,
)
from feedgauge.sources.databases import CatalogSource
from feedgauge.sources.regions import default_regions
from feedgauge.sources.stores import DatabaseStore, FolderStore
from feedgauge.sources.text_files import read_log_folder
from feedgauge.specifications import prepend_shared_definitions
from feedgauge.storage.filesystem import FileSystem
from feedgauge.warehouse.shards import write_shards
from tests.builders import (
    make_arrow_table,
    list_data_files,
    make_dataframe,
    make_quote,
    collect_sorted_rows,
    write_store,
)
from tests.comparison import run_sql
from tests.conftest import Interrupted

AS_OF = date(2024, 6, 4)
LOOKUPS = {
    "instruments": [(1, 2), (1, 2), (2, 2), (7, 7), (3, 3)],
    "exchanges": [
        (10, 1, "Paris"),
        (10, 1, "Paris"),
        (9, 1, 'Lyon, "B"'),
        (20, 2, "Tokyo"),
    ]
    + [(30, 3, "Toronto"), (40, None, "Nowhere")],
    "countries": [(1, "France"), (2, "Japan"), (3, "Canada"), (None, "Kenya")],
    "report_regions": [("eu", "France"), ("as", "Japan"), ("af", "Kenya")],
}
QUOTES = [
    make_quote("2024-06-03", 1, 10),
    make_quote("2024-06-03", 1, 10, continent="asie"),
    make_quote("2024-06-03", 2, 10, continent="asie"),
    make_quote("2024-05-20", 1, 9),
    make_quote("2024-05-17", 1, 9),
    make_quote("2024-06-01", 2, 9),
    make_quote("2024-06-05", 1, 9),
    make_quote("2024-06-04", 1, 20),
    make_quote("2024-06-04", 1, 30),
    make_quote("2024-06-04", 1, 40),
    make_quote("2024-06-04", 7, 30, "indices"),
    make_quote("2023-07-01", 7, 10),
    make_quote("2024-05-31", 3, 10, "fonds"),
]
HEADER_PREFIX = "country,exchange_code,exchange_name"
DAILY_FILES = {
    "actions_eu_2024-06-04.csv": (
        f'{HEADER_PREFIX},2024-05-20,2024-06-03\nFrance,9,"Lyon, ""B""",1,\nFrance,10,Paris,,2\n'
    ),
    "actions_as_2024-06-04.csv": f"{HEADER_PREFIX},2024-06-04\nJapan,20,Tokyo,1\n",
    "actions_am_2024-06-04.csv": f"{HEADER_PREFIX}\n",
    "actions_af_2024-06-04.csv": f"{HEADER_PREFIX}\n",
    "indices_2024-06-04.csv": f"{HEADER_PREFIX},2024-06-04\nCanada,30,Toronto,1\n",
    "fonds_2024-06-04.csv": f"{HEADER_PREFIX},2024-05-31\nFrance,10,Paris,1\n",
}


def read_csv_reports(folder: Path) -> dict[str, str]:
    return {path.name: path.read_text() for path in folder.glob("*.csv")}


@pytest.fixture
def store(spark, tmp_path) -> FolderStore:
    return FolderStore(spark, write_store(tmp_path / "store", quotes=QUOTES, **LOOKUPS))


@pytest.fixture
def sharded(spark, tmp_path) -> Path:
    folder = tmp_path / "sharded"
    write_shards(make_dataframe(spark, "quotes", QUOTES), str(folder))
    for name, rows in LOOKUPS.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return folder


def test_each_report_counts_only_qualifying_price_fields(spark):
    common_reports = {
        "equity",
        "daily index",
        "monthly index",
        "index among equities",
        "fund",
    }
    cases = {
        **{(field,): common_reports for field in CORE_PRICES},
        **{(field,): {"fund"} for field in FUND_FIELDS},
        ("cours_cloture_bid", "cours_cloture_ask"): common_reports,
        ("best_bid", "best_ask"): common_reports - {"daily index"},
        ("cours_ouverture_official",): {"equity", "index among equities", "fund"},
        ("cours_cloture_bid", "best_ask"): set(),
        (): set(),
    }
    instruments = make_dataframe(spark, "instruments", LOOKUPS["instruments"])

    def make_quotes_df(instrument_id: int, asset_class: str):
        rows = [
            make_quote(
                AS_OF,
                instrument_id,
                exchange_code,
                asset_class,
                prices=dict.fromkeys(fields, 0.0),
            )
            for exchange_code, fields in enumerate(cases)
        ]
        return make_dataframe(spark, "quotes", rows)

    daily_period = daily_window(AS_OF)
    monthly_period = monthly_window(AS_OF)
    reports = {
        "equity": compute_daily_counts(
            make_quotes_df(1, "actions"), instruments, daily_period
        ),
        "fund": compute_daily_counts(
            make_quotes_df(3, "fonds"), instruments, daily_period
        ),
        "daily index": compute_daily_counts(
            make_quotes_df(7, "indices"), instruments, daily_period
        ),
        "daily index among equities": compute_daily_counts(
            make_quotes_df(7, "actions"), instruments, daily_period
        ),
        "monthly index": compute_monthly_counts(
            make_quotes_df(7, "indices"), instruments, monthly_period, "indices"
        ),
        "index among equities": compute_monthly_counts(
            make_quotes_df(7, "actions"), instruments, monthly_period, "indices"
        ),
    }
    for name, counts in reports.items():
        expected = [
            (exchange_code,)
            for exchange_code, report_names in enumerate(cases.values())
            if name in report_names
        ]
        assert collect_sorted_rows(counts, "exchange_code") == expected, name


def test_daily_job_writes_six_reports_and_overwrites_on_rerun(spark, store, tmp_path):
    (tmp_path / "fonds_2024-06-04.csv").write_text("from an earlier run")
    run_daily_report(store, AS_OF, str(tmp_path))
    run_daily_report(store, AS_OF, str(tmp_path))
    assert read_csv_reports(tmp_path) == DAILY_FILES
    run_summaries = summarise_runs(*read_log_folder(spark, f"{tmp_path}/logs"))
    assert set(collect_sorted_rows(run_summaries, "status")) == {("SUCCESS",)}


def test_monthly_job_counts_weekends_and_indices_in_equity_shards(store, tmp_path):
    run_monthly_report(store, AS_OF, str(tmp_path), ["indices"])
    assert read_csv_reports(tmp_path) == {
        "monthly_coverage_indices_2024-06-04.csv": (
            "country;exchange_code;exchange_name;2023-07;2024-06\n"
            "Canada;30;Toronto;;1\nFrance;10;Paris;1;\n"
        )
    }


def test_unknown_asset_class_fails_fast(store, tmp_path):
    with pytest.raises(ValueError, match="bonds"):
        run_monthly_report(store, AS_OF, f"{tmp_path}/out", ["actions", "bonds"])
    assert not (tmp_path / "out").exists()


def test_corrupt_shard_fails_run_without_blocking_other_asset_classes(
    spark, sharded, tmp_path, set_conf
):
    set_conf("spark.sql.files.ignoreCorruptFiles", "true")
    shard = sharded / "quotes/asset_class=fonds/continent=europe/shard_year=2024"
    (shard / "part-9.parquet").write_text("deliberately corrupt, made up for this test")

    with pytest.raises(ReportFailed) as exc_info:
        run_daily_report(FolderStore(spark, str(sharded), True), AS_OF, str(tmp_path))

    assert list(exc_info.value.failures) == ["fonds"]
    assert read_csv_reports(tmp_path) == {
        k: v for k, v in DAILY_FILES.items() if not k.startswith("fonds")
    }
    logs, lines = read_log_folder(spark, f"{tmp_path}/logs")
    assert collect_sorted_rows(summarise_runs(logs, lines), "status") == [("ERROR",)]
    assert collect_sorted_rows(
        compute_stage_durations(lines).where("ended_at IS NULL"), "stage"
    ) == [("fonds",)]


def test_missing_shard_fails_instead_of_undercounting(spark, sharded, tmp_path):
    with pytest.raises(ReportFailed, match="Missing shards.*afrique"):
        run_daily_report(FolderStore(spark, str(sharded)), AS_OF, str(tmp_path))


def test_missing_price_column_fails_only_dependent_asset_class(store, tmp_path):
    incomplete_table = make_arrow_table("quotes", QUOTES).drop_columns("reference_nav")
    pq.write_table(incomplete_table, f"{store.root}/quotes.parquet")
    with pytest.raises(ReportFailed, match="reference_nav") as exc_info:
        run_daily_report(store, AS_OF, str(tmp_path))
    assert list(exc_info.value.failures) == ["fonds"]


@pytest.mark.parametrize(
    "column", ["cours_cloture_trade", "date_cotation", "identifiant"]
)
@pytest.mark.parametrize("run", [run_daily_report, run_monthly_report])
def test_shard_file_with_missing_column_fails_its_asset_class(
    spark, sharded, tmp_path, column, run
):
    incomplete_table = make_arrow_table(
        "quotes", [make_quote("2024-06-03", 2)]
    ).drop_columns([*SHARD_KEYS, column])
    shard = sharded / "quotes/asset_class=actions/continent=europe/shard_year=2024"
    pq.write_table(incomplete_table, shard / "part-z.parquet")
    with pytest.raises(
        ReportFailed, match=f"part-z.parquet lacks the column {column}"
    ) as exc_info:
        run(
            FolderStore(spark, str(sharded), True),
            AS_OF,
            str(tmp_path),
            ["actions", "fonds"],
        )
    assert (
        list(exc_info.value.failures) == ["actions"]
        and len(read_csv_reports(tmp_path)) == 1
    )


def test_sharded_store_includes_additional_continent(spark, sharded, tmp_path):
    oceania_quotes = [make_quote("2024-05-31", 3, 20, "fonds", continent="oceanie")]
    write_shards(make_dataframe(spark, "quotes", oceania_quotes), str(sharded))
    store = FolderStore(spark, str(sharded), allow_missing_shards=True)
    counts = run_daily_report(store, AS_OF, str(tmp_path), ["fonds"])
    assert collect_sorted_rows(counts, "exchange_code", "n_instruments") == [
        (10, 1),
        (20, 1),
    ]


def test_daily_job_reads_one_sql_table_per_shard(spark, tmp_path):
    for name, rows in LOOKUPS.items():
        make_dataframe(spark, name, rows).createOrReplaceTempView(f"db_{name}")
    for asset_class, continent in product(ASSET_CLASSES, CONTINENTS):
        rows = [
            q
            for q in QUOTES
            if (q["asset_class"], q["continent"]) == (asset_class, continent)
        ]
        columns = [
            "date_cotation",
            "identifiant",
            "int(place)",
            *get_price_fields(asset_class),
        ]
        shard = make_dataframe(spark, "quotes", rows).selectExpr(*columns)
        shard.createOrReplaceTempView(f"quotes_{asset_class}_{continent}_2024")
    store = DatabaseStore(
        CatalogSource(spark), table_names={n: f"db_{n}" for n in LOOKUPS}
    )

    run_daily_report(store, AS_OF, str(tmp_path), regions=default_regions(spark))
    assert read_csv_reports(tmp_path) == DAILY_FILES
    with pytest.raises(ReportFailed, match="quotes_fonds_europe_2023"):
        run_monthly_report(store, AS_OF, str(tmp_path), ["fonds"])


@pytest.mark.parametrize(("current_year_only", "n_days"), [(False, 2), (True, 1)])
def test_january_report_includes_december_unless_current_year_only(
    spark, tmp_path, current_year_only, n_days
):
    folder = write_store(
        tmp_path, quotes=[make_quote("2023-12-29"), make_quote("2024-01-02")], **LOOKUPS
    )
    counts = run_daily_report(
        FolderStore(spark, folder),
        date(2024, 1, 8),
        folder,
        ["actions"],
        None,
        current_year_only,
    )
    assert counts.count() == n_days


def test_default_regions_list_each_country_once(spark):
    regions = dict(collect_sorted_rows(default_regions(spark), "country", "region"))
    assert Counter(regions.values()) == {"eu": 37, "as": 29, "am": 15, "af": 16}
    assert (
        regions["Tanzania, United Republic of"] == "af" and regions["Australia"] == "as"
    )
    assert "United States" not in regions


def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(
    store, set_conf, capsys
):
    set_conf("spark.sql.maxMetadataStringLength", "5000")
    quotes = store.shards(["indices"], [2024])
    compute_daily_counts(
        quotes, store.table("instruments"), daily_window(AS_OF), ["indices"]
    ).explain()
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(date_cotation,2024-05-20)" in plan
    assert not [
        name for name in ("date_loading", "libelle", "reference_nav") if name in plan
    ]


def test_backfill_writes_only_missing_report_dates(spark, tmp_path):
    rows = [
        make_quote("2024-06-03", 1, loaded="2024-06-03"),
        make_quote("2024-06-03", 2, loaded="2024-06-05"),
    ]
    tables = make_dataframe(spark, "quotes", rows), make_dataframe(
        spark, "instruments", LOOKUPS["instruments"]
    )
    history.backfill(*tables, Period(AS_OF, AS_OF), str(tmp_path))
    existing_files = list_data_files(tmp_path)

    counts = history.backfill(
        *tables, Period(date(2024, 6, 1), date(2024, 6, 5)), str(tmp_path)
    )

    assert [
        (report_date.day, n)
        for report_date, n in collect_sorted_rows(
            counts, "report_date", "n_instruments"
        )
    ] == [
        (3, 1),
        (4, 1),
        (5, 2),
    ]
    assert existing_files < list_data_files(tmp_path)


def test_monthly_table_resumes_without_rewriting_unaffected_partitions(
    spark, tmp_path, interrupt
):
    initial_load = [
        make_quote("2024-01-05", 1),
        make_quote("2024-02-05", 1, loaded="2024-02-05"),
    ]
    april_load = [
        make_quote("2024-02-06", instrument_id, loaded="2024-04-02")
        for instrument_id in (1, 2)
    ]
    may_load = [make_quote("2024-02-08", 3, loaded="2024-05-02")]
    table = incremental.MonthlyCoverageTable(spark, str(tmp_path))
    table.catch_up(make_dataframe(spark, "quotes", initial_load))
    january_files = list_data_files(tmp_path / "coverage/month=2024-01-01")

    interrupt(FileSystem, "move", lambda files, source, target: "/coverage/" in target)
    with pytest.raises(Interrupted):
        table.catch_up(make_dataframe(spark, "quotes", initial_load + april_load))
    table.catch_up(make_dataframe(spark, "quotes", initial_load + april_load))
    table.catch_up(
        make_dataframe(spark, "quotes", initial_load + april_load + may_load)
    )

    assert collect_sorted_rows(
        table.read(), "month", "n_instruments", "last_changed"
    ) == [
        (date(2024, 1, 1), 1, None),
        (date(2024, 2, 1), 3, date(2024, 4, 1)),
    ]
    assert list_data_files(tmp_path / "coverage/month=2024-01-01") == january_files


def test_distinct_loads_with_same_row_count_are_both_merged(spark, tmp_path):
    table = incremental.MonthlyCoverageTable(spark, str(tmp_path))
    for instrument_ids in [(1, 2), (3, 4), (3, 4), (5, 6, 7)]:
        load = [
            make_quote("2024-02-05", n, loaded="2024-02-06") for n in instrument_ids
        ]
        table.catch_up(make_dataframe(spark, "quotes", load))
    assert collect_sorted_rows(table.read(), "n_instruments") == [(7,)]


def test_monthly_table_reads_only_new_store_files(spark, tmp_path):
    store = FolderStore(spark, f"{tmp_path}/a store")
    table = incremental.MonthlyCoverageTable(spark, f"{tmp_path}/table")
    write_shards(
        make_dataframe(spark, "quotes", [make_quote("2024-02-05", 1)]), store.root
    )
    table.follow(store)
    (processed_file,) = Path(store.root).rglob("part-*.parquet")
    processed_file.write_text(
        "deliberately corrupt, so that reading it again would fail"
    )
    write_shards(
        make_dataframe(
            spark, "quotes", [make_quote("2024-02-05", 2, continent="asie")]
        ),
        store.root,
    )

    table.follow(store)
    table.follow(store)

    assert collect_sorted_rows(table.read(), "n_instruments") == [(2,)]


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_sketches_approximate_distinct_counts_for_every_calendar_period(stores, name):
    spark, folder = stores[name]
    sql = """SELECT asset_class, grain, date_trunc(grain, quote_date)::DATE, exchange_code,
            count(DISTINCT instrument_id)
        FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM priced_quotes)
        GROUP BY 1, 2, 3, ROLLUP (exchange_code)"""
    exact_rows = (
        row.values()
        for row in run_sql(prepend_shared_definitions(sql), folder).to_pylist()
    )
    estimates = {
        tuple(key): n for *key, n in approx_range_coverage(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {tuple(key): n for *key, n in exact_rows}, rel=0.05, abs=2
    )


def test_sketches_stay_small_and_accurate_on_large_input(spark, tmp_path):
    quotes = make_dataframe(
        spark, "quotes", [make_quote("2024-06-03", 0), make_quote("2024-06-04", 50_000)]
    )
    expanded_quotes = quotes.selectExpr(
        "* EXCEPT (identifiant)",
        "explode(sequence(identifiant, identifiant + 99999)) AS identifiant",
    )
    table = sketches.SketchTable(spark, f"{tmp_path}/sketches")
    table.add(expanded_quotes.where("identifiant < 90000"))
    table.add(expanded_quotes.where("identifiant > 70000"))
    stored_sketches = table.read()
    estimate = (
        sketches.estimate_period(stored_sketches, daily_window(AS_OF))
        .first()
        .approx_instruments
    )
    assert estimate == pytest.approx(150_000, rel=0.05)
    assert max(len(row.sketch) for row in stored_sketches.collect()) < 9_000
