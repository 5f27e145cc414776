"""Tests for extracts, exports, shards, corrections, profiling and SQL sources."""

import csv
import math
from datetime import date, datetime
from itertools import product

import duckdb
import pytest
from pyspark.errors import AnalysisException

from feedgauge.functions.text import file_safe_name, sanitize_path_component
from feedgauge.sources.databases import (
    CatalogSource,
    JdbcSource,
    Slices,
    create_sql_source,
)
from feedgauge.sources.local import create_local_dataframe
from feedgauge.sources.stores import FolderStore
from feedgauge.storage.filesystem import FileSystem
from feedgauge.warehouse import cleaning, exports, profiling, queries, shards
from feedgauge.warehouse.corrections import CurrentQuotes
from feedgauge.warehouse.extracts import extract_name, extract_table, has_extract
from feedgauge.warehouse.repairs import repair_shards
from tests.builders import (
    list_data_files,
    make_dataframe,
    make_quote,
    collect_sorted_rows,
    count_rows_written,
    write_store,
)
from tests.comparison import assert_tables_equal
from tests.conftest import Interrupted


def test_extract_round_trips_edge_case_values(spark, tmp_path):
    # Synthetic strings covering CSV quoting and encoding edge cases.
    texts = ["".join(chars) for chars in product('a ,"\n\r\0\\#\ufeff\x85𝔸', repeat=3)]
    texts += ["NA", None]
    numbers = [0.1 + 0.2, 5e-324, math.inf, -math.inf, math.nan, None]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, n, numbers[n % 6], timestamp, text) for n, text in enumerate(texts)
    ] + [[None] * 5]
    source_df = create_local_dataframe(
        spark, rows, "a string, n bigint, x double, at timestamp_ntz, z string"
    )
    source_df.createOrReplaceTempView("troublesome")

    extracted_df = extract_table(
        CatalogSource(spark), "troublesome", "t:2024/06", f"{tmp_path}/new/deep"
    )

    assert_tables_equal(extracted_df.toArrow(), source_df.toArrow())
    for part_file in (tmp_path / "new/deep/t_2024_06.csv").glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == source_df.columns and {len(record) for record in records} == {
            5
        }


def test_single_column_extract_preserves_null_rows(spark, tmp_path):
    create_local_dataframe(
        spark, [("a",), (None,), (" ",)], "only string"
    ).createOrReplaceTempView("narrow")
    extracted_df = extract_table(CatalogSource(spark), "narrow", "t", str(tmp_path))
    assert collect_sorted_rows(extracted_df) == [(None,), (" ",), ("a",)]


def test_reuse_skips_source_read_only_for_complete_extracts(spark, tmp_path, interrupt):
    source = CatalogSource(spark)
    output_dir = str(tmp_path)
    spark.range(2).createOrReplaceTempView("small")
    spark.range(5).createOrReplaceTempView("grown")
    interrupt(FileSystem, "publish")
    with pytest.raises(Interrupted):
        extract_table(source, "grown", "a/b", output_dir)

    assert extract_table(source, "small", "a/b", output_dir, reuse=True).count() == 2
    assert (
        extract_table(
            source, "no_such_table", "a_b.csv", output_dir, reuse=True
        ).count()
        == 2
    )
    assert extract_table(source, "grown", "a/b", output_dir).count() == 5
    with pytest.raises(AnalysisException):
        extract_table(source, "no_such_table", "a/b", output_dir)

    next((tmp_path / "a_b.csv").glob("*.csv")).unlink()
    assert not has_extract(spark, "a/b", output_dir)


def test_extract_totals_include_duplicate_and_null_key_quotes(spark, tmp_path):
    rows = [
        *[make_quote("2024-05-30", 1, loaded="2024-05-31")] * 2,
        make_quote(None, None, loaded="2024-05-31", prices={}),
        make_quote("2024-06-03", 2, loaded="2024-06-03"),
        make_quote(None, None, None, "fonds"),
    ]
    totals_df = queries.cached_table_extract(spark, write_store(tmp_path, quotes=rows))
    assert collect_sorted_rows(totals_df) == [
        (1, "actions", False, 3, 1, 2, date(2024, 5, 30)),
        (2, "actions", True, 3, 1, 2, date(2024, 5, 30)),
        (3, "actions", False, 4, 2, 3, date(2024, 6, 3)),
        (3, "fonds", False, 1, 0, 1, None),
    ]


def test_extracts_any_store_table_with_all_columns(spark, tmp_path):
    instruments_df = make_dataframe(spark, "instruments", [(1, 2)]).selectExpr(
        "*", "'XX01' AS isin"
    )
    instruments_df.write.parquet(f"{tmp_path}/instruments")
    spark.range(2).write.parquet(f"{tmp_path}/customer.parquet")
    store = FolderStore(spark, str(tmp_path))
    output_dir = f"{tmp_path}/out"
    assert collect_sorted_rows(
        extract_table(store, "instruments", "a", output_dir), "isin"
    ) == [("XX01",)]
    assert collect_sorted_rows(extract_table(store, "customer", "b", output_dir)) == [
        (0,),
        (1,),
    ]


def test_failed_extract_preserves_previous_extract(spark, tmp_path, interrupt):
    source = CatalogSource(spark)
    output_dir = str(tmp_path)
    spark.range(2).createOrReplaceTempView("sound")
    spark.range(9).where(
        "id < 8 OR raise_error('broken source')"
    ).createOrReplaceTempView("broken")
    extract_table(source, "sound", "t", output_dir)

    with pytest.raises(Exception, match="broken source"):
        extract_table(source, "broken", "t", output_dir)
    interrupt(FileSystem, "publish")
    with pytest.raises(Interrupted):
        extract_table(source, "sound", "t", output_dir)

    assert (tmp_path / "t.csv").exists()
    assert collect_sorted_rows(
        extract_table(source, "no_such_table", "t", output_dir, reuse=True)
    ) == [(0,), (1,)]


def test_file_name_sanitization_matches_in_python_and_spark(spark):
    names = ["a b/c#é", "../up", "e\u0301", "株式½𝔸", "", "_ _", "???"]
    names_df = create_local_dataframe(spark, [(name,) for name in names], "name string")
    safe_names = dict(names_df.selectExpr("name", file_safe_name("name")).collect())
    assert [f"{safe_names[name]}.csv" for name in names] == list(
        map(extract_name, names)
    )
    assert safe_names["a b/c#é"] == "a b_c_é" and len(set(safe_names.values())) == len(
        names
    )
    assert (
        names_df.selectExpr(sanitize_path_component("name", replacement="$")).first()[0]
        == "a$b$c#é"
    )


def test_removes_control_characters_from_all_string_columns(spark):
    # Synthetic strings deliberately corrupted with control characters.
    df = create_local_dataframe(
        spark, [("a\tb\x85é", 1, "\0\xa0")], "`x.y` string, n int, z string"
    )
    assert collect_sorted_rows(cleaning.remove_control_characters(df)) == [
        ("abé", 1, "\xa0", 3)
    ]


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    exchanges_df = make_dataframe(
        spark, "exchanges", [(1, None, "Börse A/B"), (2, None, "Gone")]
    )
    (tmp_path / "notes.txt").write_text("kept")
    exports.export_quotes(
        make_dataframe(spark, "quotes", [make_quote(None, 1, 2)]),
        exchanges_df,
        str(tmp_path),
    )
    quotes_df = make_dataframe(
        spark,
        "quotes",
        [make_quote("2024-06-03", 1, exchange_id) for exchange_id in (1, 1, 3, None)],
    )

    exported_df = exports.export_quotes(quotes_df, exchanges_df, str(tmp_path))

    partition_dirs = sorted(
        path.name for path in tmp_path.glob("quotes_by_exchange/folder=*")
    )
    assert partition_dirs == ["folder=Börse_A_B", "folder=unknown"]
    assert collect_sorted_rows(exported_df.drop("folder")) == collect_sorted_rows(
        quotes_df
    )
    assert (tmp_path / "notes.txt").exists()


def test_export_preserves_partition_values_too_long_for_directory_names(
    spark, tmp_path
):
    names = ["%41", "è" * 200, "é" * 124]
    exchanges_df = make_dataframe(
        spark,
        "exchanges",
        [(exchange_id, None, name) for exchange_id, name in enumerate(names)],
    )
    quotes_df = make_dataframe(
        spark,
        "quotes",
        [make_quote("2024-06-03", 1, exchange_id) for exchange_id in range(3)],
    )
    exported_df = exports.export_quotes(quotes_df, exchanges_df, str(tmp_path))
    assert (tmp_path / "quotes_by_exchange" / f"folder={names[2]}").exists()
    summary_df = exports.summarise_export(exported_df, str(tmp_path))
    assert collect_sorted_rows(summary_df) == [(name, 1, 1) for name in names]


def test_export_rejects_non_ascii_directory_names_without_utf8_locale(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "has_unicode_names", lambda spark: False)
    exchanges_df = make_dataframe(spark, "exchanges", [(10, None, "é")])
    with pytest.raises(RuntimeError, match="UTF-8 locale"):
        exports.export_quotes(
            make_dataframe(spark, "quotes", [make_quote(None)]),
            exchanges_df,
            str(tmp_path),
        )


def test_interrupted_repair_loses_no_data_and_skips_valid_shards(
    spark, tmp_path, interrupt
):
    instruments_df = make_dataframe(
        spark, "instruments", [(1, 7), (1, 7), (1, None), (2, 7), (2, 3), (3, 9)]
    )
    rows = [
        *[make_quote("2023-12-29", 1, shard_year=2024)] * 2,
        make_quote("1970-01-01", 2, shard_year=2024),
        make_quote("2024-06-03", 3, 10, "fonds"),
    ]
    store = FolderStore(spark, f"{tmp_path}/a store")
    shards.write_shards(
        make_dataframe(spark, "quotes", rows).selectExpr("*", "'kept' AS own"),
        store.root,
    )
    valid_shard_files = list_data_files(tmp_path / "a store/quotes/asset_class=fonds")

    interrupt(
        FileSystem, "move", lambda fs, source, target: "asset_class=indices" in target
    )
    with pytest.raises(Interrupted):
        repair_shards(store, instruments_df)
    moves_df = repair_shards(store, instruments_df)

    assert moves_df.where("from_class != to_class OR from_year != to_year").isEmpty()
    stored_df = store.as_stored("quotes")
    assert collect_sorted_rows(
        stored_df, "identifiant", "asset_class", "shard_year", "own"
    ) == [
        *[(1, "indices", 2023, "kept")] * 2,
        (2, "actions", 2024, "kept"),
        (3, "fonds", 2024, "kept"),
    ]
    assert (
        list_data_files(tmp_path / "a store/quotes/asset_class=fonds")
        == valid_shard_files
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_repair_preserves_duplicate_and_null_key_quotes(
    spark, tmp_path, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    instruments_df = make_dataframe(
        spark, "instruments", [(1, 7), (1, 7), (None, 3), (2, None)]
    )
    rows = [
        *[make_quote("2024-06-03", 1)] * 2,
        make_quote(None, 1, None, "fonds"),
        make_quote("2024-06-03", 1, 10, "indices"),
        make_quote("2023-06-05", None, shard_year=2024),
        make_quote("2024-06-03", None),
        make_quote("2024-06-03", 2),
    ]
    store = FolderStore(spark, str(tmp_path))
    shards.write_shards(make_dataframe(spark, "quotes", rows), store.root)
    valid_shard_files = list_data_files(tmp_path / "quotes/asset_class=indices")

    moves_df = repair_shards(store, instruments_df)

    assert set(collect_sorted_rows(moves_df.drop("continent"))) == {
        ("actions", 2024, "actions", 2023, 10, 1, 0),
        ("actions", 2024, "actions", 2024, 10, 2, 1),
        ("actions", 2024, "indices", 2024, 10, 2, 1),
        ("fonds", 2024, "indices", 2024, None, 1, 1),
        ("indices", 2024, "indices", 2024, 10, 1, 1),
    }
    shard_counts_df = store.table("quotes").groupBy("asset_class", "shard_year").count()
    assert collect_sorted_rows(shard_counts_df) == [
        ("actions", 2023, 1),
        ("actions", 2024, 2),
        ("indices", 2024, 4),
    ]
    assert valid_shard_files < list_data_files(tmp_path / "quotes/asset_class=indices")


def test_reads_and_overwrites_only_the_target_shard(spark, tmp_path):
    rows = [
        make_quote("2024-06-03", 1),
        make_quote("2023-06-05", 2),
        make_quote("2024-06-03", 3, 10, "fonds"),
    ]
    shards.write_shards(make_dataframe(spark, "quotes", rows), str(tmp_path))
    files_before = list_data_files(tmp_path)

    shards.write_shards(
        make_dataframe(spark, "quotes", [make_quote("2024-06-04", 4)]), str(tmp_path)
    )

    store = FolderStore(spark, str(tmp_path), allow_missing_shards=True)
    assert collect_sorted_rows(store.table("quotes"), "identifiant") == [
        (2,),
        (3,),
        (4,),
    ]
    assert len(files_before & list_data_files(tmp_path)) == 2
    assert len(store.shards(["actions"], [2024]).inputFiles()) == 1


def test_merging_corrections_is_order_independent_and_idempotent(spark, tmp_path):
    initial_batch = [
        make_quote("2024-06-03", loaded="2024-06-03"),
        make_quote(None),
        make_quote(None),
    ]
    correction_batch = [
        make_quote("2024-06-03", loaded="2024-06-05", prices={"best_bid": 2.0})
    ]
    for name, batches in {
        "a": [initial_batch, correction_batch],
        "b": [correction_batch, initial_batch, initial_batch],
    }.items():
        current_quotes = CurrentQuotes(spark, f"{tmp_path}/{name}")
        for batch in batches:
            current_quotes.merge(make_dataframe(spark, "quotes", batch))
        assert collect_sorted_rows(
            current_quotes.read(), "cours_cloture_trade", "best_bid", "load_dates"
        ) == [(None, 2.0, [date(2024, 6, 3), date(2024, 6, 5)])]
        assert current_quotes.quarantine().count() == 2


def test_merge_across_months_writes_only_corrected_rows(spark, tmp_path):
    quote_dates = [date(2023, month, 2) for month in range(1, 11)]
    current_quotes = CurrentQuotes(spark, str(tmp_path))
    current_quotes.merge(
        make_dataframe(
            spark,
            "quotes",
            [make_quote(day, n) for day in quote_dates for n in range(500)],
        )
    )
    files_before = list_data_files(tmp_path)

    current_quotes.merge(
        make_dataframe(
            spark,
            "quotes",
            [make_quote(day, 7, loaded="2024-06-05") for day in quote_dates],
        )
    )

    assert (
        files_before < list_data_files(tmp_path)
        and count_rows_written(tmp_path, since=files_before) == 10
    )
    load_counts_df = current_quotes.read().groupBy("date_loading").count()
    assert collect_sorted_rows(load_counts_df) == [
        (None, 4_990),
        (date(2024, 6, 5), 10),
    ]
    current_quotes.compact()
    assert spark.read.parquet(f"{tmp_path}/current_quotes").count() == 5_000


def test_profiling_infers_types_from_string_lengths_and_writes_valid_ddl(
    spark, tmp_path
):
    schema = "a bigint, b int, c bigint, d bigint, e string, `f g` string, h double"
    df = create_local_dataframe(
        spark, [(9999, -1000, 10**9, None, "𝔸é ", None, 1.5)], schema
    )

    profile_df = profiling.profile_tables({"t": df}, str(tmp_path))

    assert [
        storage_type
        for _, storage_type in collect_sorted_rows(
            profile_df, "position", "storage_type"
        )
    ] == [
        "SMALLINT",
        "INTEGER",
        "BIGINT",
        "SMALLINT",
        "VARCHAR(3)",
        "VARCHAR(1)",
        "REAL",
    ]
    with duckdb.connect() as connection:
        connection.execute(
            (tmp_path / "t.sql").read_text() * 2 + "INSERT INTO t (a) VALUES (1)"
        )
        assert isinstance(connection.sql("FROM t").fetchall()[0][0], date)
    with pytest.raises(TypeError, match="array"):
        profiling.measure_column_sizes(df.selectExpr("array(a) AS nested"))


def test_sql_source_raises_on_invalid_queries_and_binds_parameters_safely(spark):
    source = create_sql_source(spark)
    with pytest.raises(ValueError, match="empty"):
        source.query("  ")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        source.query("SELECT * FROM no_such_table")
    for parameters in (None, {"other": 1}):
        with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
            source.query("SELECT :value", parameters)
    for injection_payload in ("x' OR 'a'='a", "\\' OR true --"):
        assert (
            source.query("SELECT :value;", {"value": injection_payload}).first()[0]
            == injection_payload
        )


def test_jdbc_source_applies_connection_and_partitioning_options(spark, monkeypatch):
    # The URL and password are dummy values; no connection is opened.
    jdbc_options = {"url": "jdbc:none://db.invalid/quotes", "password": "made-up"}
    source = create_sql_source(
        spark, jdbc_options, {"quot*": Slices("identifiant", 0, 100, 4)}
    )
    assert "made-up" not in repr(source)
    with pytest.raises(Exception, match="SQLException"):
        source.table("quotes")

    monkeypatch.setattr(JdbcSource, "_load", lambda self, options: options)
    assert (
        source.table("quotes").items() >= {**jdbc_options, "numPartitions": "4"}.items()
    )
    assert source.native_query("SELECT 1;")["dbtable"] == "(SELECT 1\n) source_query"


def test_jdbc_source_supports_same_query_interface_as_catalog_source(
    spark, monkeypatch
):
    def fake_load(source, options):
        return source.spark.range({"numbers": 5, "other.small": 2}[options["dbtable"]])

    monkeypatch.setattr(JdbcSource, "_load", fake_load)
    spark.range(100).createOrReplaceTempView("numbers")
    sql = """WITH wanted AS (SELECT * FROM numbers WHERE id > :least)
        SELECT id, :text FROM wanted WHERE id NOT IN (SELECT id + 2 FROM `other.small`)"""
    result_df = create_sql_source(spark, {"url": "none"}).query(
        sql, {"least": 1, "text": "' OR 1=1 --"}
    )
    assert collect_sorted_rows(result_df) == [(4, "' OR 1=1 --")]
    assert spark.table("numbers").count() == 100
