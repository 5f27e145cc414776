"""Test delivery jobs on the local filesystem, using synthetic valid and malformed files."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from feedgauge.deliveries import checks, master, scans
from feedgauge.deliveries.inference import read_delimited_table
from feedgauge.deliveries.inferred_loads import InferredTable
from feedgauge.deliveries.loads import (
    DatedSnapshotLoader,
    MasterSnapshotLoader,
    QuoteShards,
)
from feedgauge.deliveries.reconciliation import reconcile
from feedgauge.deliveries.refresh import refresh_master, refresh_report
from feedgauge.deliveries.selection import (
    MASTER_LAYOUT,
    MASTER_PREFIX,
    QUOTE_PREFIX,
    get_current_deliveries,
)
from feedgauge.sources.landing import FolderLanding
from feedgauge.sources.local import create_local_dataframe
from feedgauge.sources.stores import FolderStore
from feedgauge.storage.filesystem import FileSystem
from feedgauge.storage.versions import VersionedCatalog
from tests.builders import (
    deliver_master,
    deliver_quotes,
    make_dataframe,
    make_quote,
    collect_sorted_rows,
    write_file,
    write_store,
)
from tests.conftest import Interrupted

TODAY = date(2024, 6, 11)


@pytest.fixture
def supplier(tmp_path) -> Path:
    return tmp_path / "supplier"


def landing(spark, *suppliers: Path) -> FolderLanding:
    return FolderLanding(spark, [str(folder) for folder in suppliers])


def test_preserves_line_numbers_across_splits_and_part_files(spark, supplier, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    write_file(
        supplier / "f/csv/plain [1].csv",
        "\ufeffn\r",
        *(f"{n}\r" for n in range(2, 3000)),
    )
    write_file(supplier / "f/csv/parts.csv/part-0", "n", *map(str, range(2, 1000)))
    write_file(supplier / "f/csv/parts.csv/part-1", *map(str, range(1000, 3000)))
    landing_zone = landing(spark, supplier)

    contents = landing_zone.open(landing_zone.listing)

    assert collect_sorted_rows(contents.files, "header") == [("n",), ("n",)]
    expected_lines = [(n, str(n)) for n in range(2, 3000)]
    assert collect_sorted_rows(contents.lines, "line_no", "line") == sorted(
        expected_lines * 2
    )


def test_landing_rejects_non_directory_path(spark, tmp_path):
    for path in (tmp_path / "absent", write_file(tmp_path / "file", "x")):
        with pytest.raises(NotADirectoryError):
            landing(spark, path)


def test_read_all_snapshots_parses_dates_from_paths(spark, supplier):
    deliver_master(supplier, "2024-05-06", '1,2,"a, ""b""",.5,TRUE,', "x,2,bad,,,")
    deliver_master(supplier, "2024-04-31", "2;7;NA;;;", sep=";")
    deliver_master(supplier, "latest", "3,7,stray,,,")
    df = scans.read_all_snapshots(landing(spark, supplier))
    assert collect_sorted_rows(
        df, "code_valoren", "snapshot_date", "delivered_at", "libelle", "actif"
    ) == [
        (1, date(2024, 5, 6), datetime(2024, 5, 6, 8), 'a, "b"', True),
        (2, None, None, None, None),
    ]


def test_selects_latest_snapshot_by_modification_time(spark, supplier):
    latest_by_mtime = deliver_master(supplier, "2024-05-06", "1,2,old name,,,")
    latest_by_name = deliver_master(supplier, "2024-05-13", "1,2,new name,,,")
    write_file(
        latest_by_name.with_name("unreadable.csv.gz"),
        "not gzip, so reading it would fail",
    )
    os.utime(latest_by_name.parents[1], (1000, 1000))
    os.utime(latest_by_mtime.parents[1], (2000, 2000))
    df = scans.read_latest_snapshots(landing(spark, supplier), ["libelle", "absent"])
    assert collect_sorted_rows(df, "is_latest_name", "libelle", "absent") == [
        (False, "old name", None)
    ]
    by_name_df = get_current_deliveries(
        landing(spark, supplier), MASTER_PREFIX, by_name=True
    )
    assert collect_sorted_rows(by_name_df, "file_name") == [(latest_by_name.name,)]


def test_reads_all_matching_files_regardless_of_layout(spark, supplier):
    folder = supplier / f"{QUOTE_PREFIX}any" / "csv"
    write_file(folder / "a.csv", "x,y", "1,2")
    write_file(folder / "b.csv", '"y"\tz\tx', "4\t0\t3", "too\tshort")
    write_file(folder / "c.csv.tmp", "x,y", "5,6")
    landing_zone = landing(spark, supplier)
    df = scans.read_matching_files(landing_zone, QUOTE_PREFIX, ["x", "y"])
    assert collect_sorted_rows(df, "x", "y") == [("1", "2"), ("3", "4")]
    with pytest.raises(ValueError, match="empty"):
        scans.read_matching_files(landing_zone, QUOTE_PREFIX, ["x"], "")
    with pytest.raises(FileNotFoundError):
        scans.read_matching_files(landing_zone, QUOTE_PREFIX, ["x"], "*.CSV")


def test_read_delimited_table_registers_view_with_inferred_schema(spark, tmp_path):
    lines = ["id;p.q;ok;id;none", "1;2;true;2024-01-01;", "NA;.5;;x;NA"]
    path = write_file(tmp_path / "t.csv", *lines)
    read_delimited_table(spark, str(path), "opened", sep=";")
    df = spark.table("opened")
    assert dict(df.dtypes) == {
        "id": "bigint",
        "p.q": "double",
        "ok": "boolean",
        "id_4": "string",
        "none": "string",
    }
    assert collect_sorted_rows(df) == [
        (None, 0.5, None, "x", None),
        (1, 2.0, True, "2024-01-01", None),
    ]


def test_read_delimited_table_unions_files_in_folder(spark, tmp_path):
    write_file(tmp_path / "a.csv", "x,y", "1,2")
    write_file(tmp_path / "b.csv", "y,x", "4.5,3")
    union_df = read_delimited_table(spark, str(tmp_path), "opened", pattern="*.csv")
    first_df = read_delimited_table(
        spark, str(tmp_path), "opened", pattern="*.csv", first_only=True
    )
    assert (collect_sorted_rows(union_df), collect_sorted_rows(first_df)) == (
        [(1, 2.0), (3, 4.5)],
        [(1, 2)],
    )


def test_read_delimited_table_rejects_invalid_arguments_and_malformed_lines(
    spark, tmp_path
):
    path = str(write_file(tmp_path / "t.csv", "a,b", "1,2", "3"))
    with pytest.raises(FileNotFoundError):
        read_delimited_table(spark, f"{tmp_path}/absent.csv", "t")
    with pytest.raises(ValueError, match="name is empty"):
        read_delimited_table(spark, path, "")
    with pytest.raises(ValueError, match="separator"):
        read_delimited_table(spark, path, "t", sep="|")
    with pytest.raises(ValueError, match="no readable header"):
        read_delimited_table(spark, str(write_file(tmp_path / "empty.csv")), "t")
    with pytest.raises(ValueError, match="Line 3 of t.csv"):
        read_delimited_table(spark, path, "t")
    assert collect_sorted_rows(
        read_delimited_table(spark, path, "t", skip_malformed=True)
    ) == [(1, 2)]


@pytest.mark.parametrize(
    ("schema", "error"),
    [
        ("b string, a int", checks.ColumnOrderError),
        ("a int, B string", checks.MissingColumnsError),
        ("a double, b string", TypeError),
    ],
)
def test_validate_schema_requires_leading_columns_to_match_layout(spark, schema, error):
    layout = {"a": "int", "b": "text"}
    checks.validate_schema(
        create_local_dataframe(spark, [], "a int, b string, extra date"), layout
    )
    with pytest.raises(error):
        checks.validate_schema(create_local_dataframe(spark, [], schema), layout)


def test_master_load_rejects_bad_headers_quarantines_bad_rows_and_is_idempotent(
    spark, tmp_path
):
    valid, reordered, incomplete = (
        tmp_path / name for name in ("good", "swapped", "short")
    )
    deliver_master(valid, "2024-06-03", "1,2,abc,,,", "2.5,2,abc,,,", "", '"open,2')
    older_file = deliver_master(reordered, "2024-05-27", "9,2,no fallback,,,")
    os.utime(older_file.parents[1], (1000, 1000))
    deliver_master(reordered, "2024-06-03", header=list(MASTER_LAYOUT)[::-1])
    deliver_master(incomplete, "2024-06-03", header=["code_valoren"])
    loader = MasterSnapshotLoader(spark, f"{tmp_path}/store")

    loader.load_newest(landing(spark, valid, reordered, incomplete), TODAY)
    loader.load_newest(
        FolderLanding(spark, [f"{valid.as_uri()}/", str(incomplete)]), TODAY
    )

    assert collect_sorted_rows(loader.rows(), "date_loading", "code_valoren") == [
        (TODAY, 1)
    ]
    assert collect_sorted_rows(loader.ledger(), "verdict") == [
        ("missing_columns",),
        ("ok",),
        ("wrong_order",),
    ]
    assert collect_sorted_rows(loader.quarantine(), "line_no", "line", "fault") == [
        (3, "2.5,2,abc,,,", "bad_type"),
        (5, '"open,2', "malformed"),
    ]


def test_master_load_sizes_column_types_to_data_and_widens_them(
    spark, supplier, tmp_path
):
    loader = MasterSnapshotLoader(spark, str(tmp_path))
    table_dir = tmp_path / "master_loads"
    deliver_master(supplier, "2024-06-03", "9999,2,abc,,,")
    loader.load_newest(landing(spark, supplier), TODAY)
    dtypes = spark.read.parquet(str(table_dir)).dtypes
    assert (
        dtypes[0] == ("date_loading", "date") and ("code_valoren", "smallint") in dtypes
    )

    deliver_master(supplier, "2024-06-10", "5000000000,2,a,,,")
    loader.load_newest(landing(spark, supplier), TODAY)

    ddl = (table_dir / "_create_table.sql").read_text()
    assert '"code_valoren" BIGINT' in ddl and '"libelle" VARCHAR(3)' in ddl
    assert collect_sorted_rows(loader.rows(), "code_valoren") == [
        (9999,),
        (5_000_000_000,),
    ]


def test_interrupted_quote_load_resumes_after_new_files_arrive(
    spark, supplier, tmp_path, interrupt
):
    deliver_quotes(
        supplier,
        "2024-06-10",
        "actions,europe,2024-06-10,1,10,5,,,",
        "fonds,asie,2023-12-29,2,10,,,,",
        "actions,,2024-06-10,3,10,5,,,",
    )
    shards = QuoteShards(spark, f"{tmp_path}/store")
    interrupt(FileSystem, "move", lambda fs, source, target: "quotes_ledger" in target)
    with pytest.raises(Interrupted):
        shards.load(landing(spark, supplier), date(2024, 6, 10))
    deliver_quotes(supplier, "2024-06-11", "actions,europe,2024-06-11,4,10,5,,,")

    shards.load(landing(spark, supplier), TODAY)

    quotes_df = FolderStore(spark, f"{tmp_path}/store").table("quotes")
    assert collect_sorted_rows(
        quotes_df, "identifiant", "continent", "shard_year", "date_loading"
    ) == [
        (1, "europe", 2024, date(2024, 6, 10)),
        (2, "asie", 2023, date(2024, 6, 10)),
        (4, "europe", 2024, TODAY),
    ]
    assert collect_sorted_rows(shards.quarantine(), "line_no", "fault") == [
        (4, "bad_key")
    ]


def test_upsert_master_is_idempotent(spark, supplier, tmp_path):
    updated_at = datetime(2024, 5, 1)
    stored_df = make_dataframe(
        spark, "instruments", [(n, 2, "stored", 1.0, True, updated_at) for n in (1, 2)]
    )
    deliver_master(
        supplier,
        "2024-06-03",
        "1,7,newer,2,false,2024-06-01 00:00:00",
        "2,7,as old,2,false,2024-05-01 00:00:00",
        "3,3,new,,,",
        ",3,no code,,,",
    )
    catalog = VersionedCatalog(spark, f"{tmp_path}/catalog")

    first_df = master.upsert_master(stored_df, landing(spark, supplier), catalog)
    second_df = master.upsert_master(first_df, landing(spark, supplier), catalog)

    assert collect_sorted_rows(
        first_df, "code_valoren", "action", "libelle", "nominal"
    ) == [
        (1, "updated", "newer", 2.0),
        (2, "kept", "stored", 1.0),
        (3, "inserted", "new", None),
    ]
    assert collect_sorted_rows(second_df, *MASTER_LAYOUT) == collect_sorted_rows(
        first_df, *MASTER_LAYOUT
    )
    assert collect_sorted_rows(
        catalog.read("instruments_quarantine_v001"), "fault"
    ) == [("null_code",)]


def test_refresh_report_is_idempotent(spark, supplier, tmp_path):
    lines = [f"actions,europe,2024-06-10,{code},10,5,,," for code in (1, 2, "x")]
    deliver_quotes(supplier, "2024-06-10", *lines)
    deliver_quotes(supplier, "2024-06-11", "1", header=["other"])
    quotes_df = make_dataframe(spark, "quotes", [make_quote("2024-06-10", 1)])
    instruments_df = make_dataframe(spark, "instruments", [(1, 2), (2, 2)])

    for _ in range(2):
        counts_df = refresh_report(
            quotes_df, instruments_df, landing(spark, supplier), TODAY, str(tmp_path)
        )
        assert collect_sorted_rows(counts_df, "n_before", "n_after") == [(1, 2)]
        assert {path.name: path.read_text() for path in tmp_path.glob("*.csv")} == {
            "refreshed_actions_2024-06-11.csv": "exchange_code,2024-06-10\n10,2\n",
            "refreshed_indices_2024-06-11.csv": "exchange_code\n",
            "refreshed_fonds_2024-06-11.csv": "exchange_code\n",
        }
        quarantine_df = spark.read.parquet(f"{tmp_path}/quarantined_lines")
        assert collect_sorted_rows(quarantine_df, "fault") == [
            ("bad_layout",),
            ("bad_type",),
        ]
        assert spark.read.parquet(f"{tmp_path}/refused_files").count() == 1


def line_for(instrument: int, close: str = "5") -> str:
    return f"actions,europe,2024-06-10,{instrument},10,{close},,,"


def test_loads_deliveries_with_unusual_file_names(spark, supplier, tmp_path):
    for instrument, prefix in enumerate(["_", ".", "at 08:00 ", "x" * 200]):
        path = deliver_quotes(supplier, "2024-06-10", line_for(instrument))
        path.rename(path.with_name(prefix + path.name))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("**/*.parquet"))
    shards = QuoteShards(spark, f"{tmp_path}/store")

    shards.load(landing(spark, supplier), TODAY)

    assert collect_sorted_rows(shards.rows(), "identifiant") == [(0,), (1,), (2,), (3,)]
    assert set(checkpoint_dir.glob("**/*.parquet")) == staged_before


def test_scan_skips_folders_with_other_prefixes(spark, supplier, interrupt):
    deliver_master(supplier, "2024-06-03", "1,2,One,,,")
    deliver_quotes(supplier, "2024-06-10", line_for(1))
    interrupt(
        FileSystem, "descendants", lambda fs, folder, *args: QUOTE_PREFIX in folder
    )
    assert scans.read_all_snapshots(landing(spark, supplier)).count() == 1


def test_empty_latest_snapshot_yields_no_rows_on_load_or_scan(
    spark, supplier, tmp_path
):
    older_file = deliver_master(supplier, "2024-05-27", "9,2,last week,,,")
    os.utime(older_file.parents[1], (1000, 1000))
    (supplier / f"{MASTER_PREFIX}2024-06-03" / "csv").mkdir(parents=True)
    loader = MasterSnapshotLoader(spark, f"{tmp_path}/store")
    loader.load_newest(landing(spark, supplier), TODAY)
    assert loader.rows().isEmpty()
    assert scans.read_latest_snapshots(landing(spark, supplier), ["libelle"]).isEmpty()


def test_modified_file_is_loaded_incrementally_or_rejected_without_duplicates(
    spark, supplier, tmp_path
):
    shards = QuoteShards(spark, f"{tmp_path}/store")

    def deliver_and_load(*lines: str) -> list[int]:
        deliver_quotes(supplier, "2024-06-10", *lines)
        shards.load(landing(spark, supplier), TODAY)
        return [
            instrument
            for (instrument,) in collect_sorted_rows(shards.rows(), "identifiant")
        ]

    line1, line2, line3, line4 = map(line_for, range(1, 5))
    assert deliver_and_load(line1, line2[:20]) == [1]
    assert deliver_and_load(line1, line2, line3) == [1, 2, 3]
    assert deliver_and_load() == [1, 2, 3]
    assert deliver_and_load(line1, line2, line3) == [1, 2, 3]
    assert deliver_and_load(line1, line2, f"{line3}7", line4) == [1, 2, 3, 4]
    assert deliver_and_load(line4, line1, line2, f"{line3}7", line4) == [1, 2, 3, 4]

    assert collect_sorted_rows(shards.quarantine().groupBy("fault").count()) == [
        ("changed_after_load", 1 + 5),
        ("malformed", 1),
    ]
    assert collect_sorted_rows(shards.ledger(), "verdict", "n_accepted") == [
        ("changed_after_load", 4)
    ]


def test_snapshot_loader_accepts_custom_layout_and_name_pattern(
    spark, supplier, tmp_path
):
    write_file(supplier / "fx_2024-06-10/csv/rates.txt", "pair;mid rate", "EURUSD;1.08")
    loader = DatedSnapshotLoader(
        spark, str(tmp_path), "rates", {"pair": "text", "mid rate": "float"}
    )
    loader.load_newest(
        landing(spark, supplier), TODAY, prefix="fx_", name_pattern="^rates"
    )
    assert collect_sorted_rows(loader.rows(), "date_loading", "pair", "mid rate") == [
        (TODAY, "EURUSD", 1.08)
    ]


def test_schema_is_inferred_once_and_enforced_on_later_files(spark, supplier, tmp_path):
    def load(snapshot_date: str, *lines: str) -> str:
        if snapshot_date:
            write_file(supplier / f"fx_{snapshot_date}/csv/rates.csv", *lines)
        table = InferredTable(spark, str(tmp_path), "rates")
        return table.load(landing(spark, supplier), "fx_", "^rates", TODAY)

    supplier.mkdir()
    header = "line;fault;Line;;a`.b"
    assert load("") == "absent"
    assert load("2024-06-07") == "unreadable"
    assert (
        load("2024-06-10", header, "-1000;TRUE;1;;x", "2;NA;.5;;yz", "cut") == "loaded"
    )
    assert load("") == "unchanged"
    assert load("2024-06-11", header, "3;false;2;a;b", "text;;;;") == "loaded"

    table = InferredTable(spark, str(tmp_path), "rates")
    assert table.rows().columns[:6] == [
        "date_loading",
        "line",
        "fault",
        "Line_3",
        "_4",
        "a`.b",
    ]
    assert collect_sorted_rows(table.rows().drop("file_id", "line_no")) == [
        (TODAY, -1000, True, 1.0, None, "x"),
        (TODAY, 2, None, 0.5, None, "yz"),
        (TODAY, 3, False, 2.0, "a", "b"),
    ]
    assert collect_sorted_rows(table.quarantine(), "line_no", "fault") == [
        (3, "bad_type"),
        (4, "malformed"),
    ]
    assert '"line" INTEGER' in (tmp_path / "rates/_create_table.sql").read_text()
    with pytest.raises(ValueError, match="cannot name a table"):
        InferredTable(spark, str(tmp_path), "")


def test_conflicts_list_every_supplier_with_non_null_value(spark, tmp_path):
    for name, instrument_type in {"a": 2, "b": 2, "c": 7, "silent": ""}.items():
        deliver_master(
            tmp_path / name,
            "2024-06-03",
            f"1,{instrument_type},One,,,",
            "2,3,Agreed,,,",
        )
    landing_zone = FolderLanding(spark, ["a", "b", "c", "silent"], str(tmp_path))
    assert collect_sorted_rows(master.find_supplier_conflicts(landing_zone)) == [
        (1, "instrument_type", "2", "a", 3, 2),
        (1, "instrument_type", "2", "b", 3, 2),
        (1, "instrument_type", "7", "c", 3, 1),
    ]


def test_refresh_master_is_restartable_and_idempotent(
    spark, supplier, tmp_path, interrupt
):
    quotes = [make_quote("2024-06-10", instrument) for instrument in (1, 2, 3)]
    store_dir = write_store(
        tmp_path / "store", quotes=quotes, instruments=[(1, 2), (2, 2)]
    )
    store = FolderStore(spark, store_dir)
    store.replace(
        "instruments", store.table("instruments").selectExpr("*", "'XX' AS isin")
    )
    deliver_master(
        supplier, "2024-06-10", "1,7,,,,2024-06-10 08:00:00", "3,2,,,,", ",2,,,,"
    )

    interrupt(
        FileSystem, "publish", lambda fs, source, target: target.endswith(".parquet")
    )
    with pytest.raises(Interrupted):
        refresh_master(store, landing(spark, supplier), TODAY)

    for expected in [(2, 2, 1, 1), (2, 2, 0, 0)]:
        impact_df = refresh_master(store, landing(spark, supplier), TODAY)
        assert collect_sorted_rows(
            impact_df, "n_before", "n_after", "n_gained", "n_lost"
        ) == [expected]
        stored_rows = collect_sorted_rows(
            store.as_stored("instruments"), "code_valoren", "instrument_type", "isin"
        )
        assert stored_rows == [(1, 7, "XX"), (2, 2, "XX"), (3, 2, None)]
    assert collect_sorted_rows(store.table("instruments_quarantine"), "fault") == [
        ("null_code",)
    ]


def test_reconcile_assigns_status_to_each_delivered_quote(spark, supplier):
    missing_day_line = line_for(0).replace("06-10", "06-07")
    lines = [
        missing_day_line,
        line_for(1),
        line_for(2, ""),
        line_for(3, "9"),
        line_for(3),
        line_for(4),
    ]
    deliver_quotes(supplier, "2024-06-10", *lines)
    close_prices = [(2, 1.0), (3, 5.0), (3, 6.0), (4, None), (4, float("nan"))]
    stored_rows = [
        make_quote("2024-06-10", n, prices={"cours_cloture_trade": close})
        for n, close in close_prices
    ]
    result_df = reconcile(
        landing(spark, supplier), make_dataframe(spark, "quotes", stored_rows)
    )
    assert collect_sorted_rows(
        result_df, "instrument_id", "line_no", "n_stored", "status"
    ) == [
        (0, 2, 0, "day_missing"),
        (1, 3, 0, "quote_missing"),
        (2, 4, 1, "unpriced"),
        (3, 6, 2, "matched"),
        (4, 7, 2, "differs"),
    ]
