"""End-to-end CLI tests, from landing folder to report, using synthetic input files."""

import json

import pyarrow.parquet as pq
import pytest

from feedgauge.cli import main
from tests.builders import (
    make_arrow_table,
    list_data_files,
    deliver_master,
    deliver_quotes,
    make_quote,
    write_store,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_pipeline_loads_deliveries_and_writes_reports(tmp_path):
    supplier = tmp_path / "supplier"
    store = tmp_path / "store"
    output = tmp_path / "output"
    deliver_quotes(supplier, "2024-06-10", "actions,europe,2024-06-10,1,10,5,,,")
    deliver_master(supplier, "2024-06-10", "1,2,One,,,")
    common_args = ["--store", store, "--as-of", "2024-06-11"]
    run("load-quotes", supplier, *common_args)
    run("load-master", supplier, *common_args)
    lookups = {
        "instruments": (1, 2),
        "exchanges": (10, 1, "Paris"),
        "countries": (1, "France"),
    }
    for name, row in lookups.items():
        pq.write_table(make_arrow_table(name, [row]), store / f"{name}.parquet")

    report_args = [
        *common_args,
        "--output",
        output,
        "--classes",
        "actions",
        "--allow-missing-shards",
    ]
    run("daily", *report_args, "--default-regions")
    run("monthly", *report_args)
    run("backfill", *common_args, "--output", output, "--since", "2024-06-10")
    run("repair", "--store", store, "--output", output)
    run("track-months", "--store", store, "--output", output)
    run(
        "load-table",
        supplier,
        *common_args,
        "--table",
        "inferred",
        "--prefix",
        "raw_data_permids_",
    )
    run("logs", output / "logs", "--output", output)

    for name in (
        "actions_eu_2024-06-11.csv",
        "monthly_coverage_actions_2024-06-11.csv",
    ):
        assert (
            (output / name)
            .read_text()
            .replace(";", ",")
            .endswith("\nFrance,10,Paris,1\n")
        )
    assert (
        pq.read_table(output / "run_summaries")["status"].to_pylist() == ["SUCCESS"] * 2
    )
    assert pq.read_table(output / "past_counts")["report_date"].to_pylist() == [
        "2024-06-11"
    ]
    assert pq.read_table(store / "master_loads")["libelle"].to_pylist() == ["One"]
    assert pq.read_table(store / "inferred")["libelle"].to_pylist() == ["One"]
    assert pq.read_table(output / "moves")["n_rows"].to_pylist() == [1]
    assert pq.read_table(output / "coverage")["n_gained"].to_pylist() == [1]


def test_daily_grid_reflects_instrument_type_change(tmp_path):
    store = write_store(
        tmp_path / "store",
        quotes=[
            make_quote("2024-06-10", instrument, 10, "fonds") for instrument in (1, 2)
        ],
        instruments=[(1, 3), (2, 2)],
        exchanges=[(10, 1, "Paris")],
        countries=[(1, "France")],
    )

    def run_daily_and_read_last_line() -> str:
        report_args = ["--as-of", "2024-06-11", "--classes", "fonds"]
        run("daily", "--store", store, "--output", tmp_path, *report_args)
        return (tmp_path / "fonds_2024-06-11.csv").read_text().splitlines()[-1]

    assert run_daily_and_read_last_line() == "France,10,Paris,1"
    deliver_master(tmp_path / "supplier", "2024-06-10", "2,3,Two,,,2024-06-10 08:00:00")
    run("update-master", tmp_path / "supplier", "--store", store)
    assert run_daily_and_read_last_line() == "France,10,Paris,2"


def test_lists_queries_and_writes_query_result(sample_store, tmp_path, capsys):
    run("queries")
    assert "stale_listings" in capsys.readouterr().out
    run("query", "stale_listings", "--store", sample_store, "--output", tmp_path)
    assert pq.read_table(tmp_path / "stale_listings").num_rows > 0


def test_extract_reads_from_configured_source(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("numbers")
    (tmp_path / "source.json").write_text(
        json.dumps({"table_names": {"countries": "numbers"}})
    )
    options = ["--database", tmp_path / "source.json", "--output", tmp_path]
    for name in ("numbers", "countries"):
        run("extract", name, *options)
        assert spark.read.csv(f"{tmp_path}/{name}.csv", header=True).count() == 3
    with pytest.raises(SystemExit, match="continents"):
        run("daily", *options, "--allow-missing-shards")


def test_watch_stops_after_processing_available_files(tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("quotes", [make_quote("2024-06-03")]),
        tmp_path / "inbox/1.parquet",
    )
    run("watch", "sessions", tmp_path / "inbox", "--output", tmp_path / "live")
    assert list_data_files(tmp_path / "live/sessions")
    with pytest.raises(SystemExit, match="--store"):
        run("watch", "coverage", tmp_path / "inbox", "--output", tmp_path / "live")
