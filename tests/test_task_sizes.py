"""Tests that task count scales with quote volume while task size stays bounded."""

import pytest

from feedgauge.audits import queries as audits
from feedgauge.listings import queries as listings
from feedgauge.operators import frames
from feedgauge.schemas import PRICE_FIELDS
from feedgauge.sources.stores import FolderStore, read_table
from feedgauge.warehouse import queries as warehouse
from feedgauge.warehouse.corrections import CurrentQuotes
from feedgauge.warehouse.repairs import repair_shards
from feedgauge.warehouse.shards import write_shards
from tests.task_metrics import measure_task_metrics

N_QUOTES = 24_000
ROWS_PER_TASK = 1_000


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    """Write six days of constant prices per instrument. Odd IDs are misclassified indices."""
    folder = str(tmp_path_factory.mktemp("sized"))
    spark.range(N_QUOTES).selectExpr(
        *("'actions' AS asset_class", "'europe' AS continent", "2024 AS shard_year"),
        "DATE '2024-05-01' + int(id % 6) AS date_cotation",
        *("id DIV 6 AS identifiant", "10L AS place"),
        *(f"double(xxhash64(id DIV 6, '{name}')) AS {name}" for name in PRICE_FIELDS),
        "DATE '2024-05-10' AS date_loading",
    ).write.parquet(f"{folder}/quotes.parquet")
    spark.range(N_QUOTES // 6).selectExpr(
        "id AS code_valoren", "IF(id % 2 = 0, 2, 7) AS instrument_type"
    ).write.parquet(f"{folder}/instruments.parquet")
    return folder


@pytest.fixture
def in_small_tasks(spark, store, monkeypatch):
    """Lower ROWS_PER_TASK and return a helper that collects a query and checks its task sizes."""
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK)

    def run_query(query) -> list:
        rows = []
        metrics = measure_task_metrics(
            spark, lambda: rows.extend(query(spark, store).collect())
        )
        assert 0 < metrics.most_rows_received < 2 * ROWS_PER_TASK
        return rows

    return run_query


def test_repair_sorts_and_joins_in_bounded_tasks(spark, in_small_tasks, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    moves = in_small_tasks(warehouse.quote_shard_repair)
    assert {row.to_class: row.n_rows for row in moves} == {
        "actions": 12_000,
        "indices": 12_000,
    }
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size


@pytest.mark.parametrize(("broadcast_limit", "n_scans"), [("10k", 5), ("-1", 6)])
def test_repair_limits_store_scans_with_large_instrument_master(
    spark, store, tmp_path, set_conf, broadcast_limit, n_scans
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    sharded_store = FolderStore(spark, str(tmp_path))
    write_shards(read_table(spark, store, "quotes"), sharded_store.root)
    instruments = spark.range(N_QUOTES // 6).selectExpr(
        "id AS code_valoren", "IF(id % 100 = 0, 7, 2) AS instrument_type"
    )

    repair_metrics = measure_task_metrics(
        spark, lambda: repair_shards(sharded_store, instruments)
    )
    rerun_metrics = measure_task_metrics(
        spark, lambda: repair_shards(sharded_store, instruments)
    )

    # The first scan reads no columns; it only counts rows to size the tasks.
    assert (
        repair_metrics.rows_read // N_QUOTES,
        rerun_metrics.rows_read // N_QUOTES,
    ) == (n_scans, 2)
    assert (
        sharded_store.table("quotes").where("asset_class = 'indices'").count()
        == N_QUOTES // 100
    )


def test_merge_shuffles_new_quotes_once_without_reshuffling_table(
    spark, store, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    quotes = spark.read.parquet(f"{store}/quotes.parquet")
    redelivered_quotes = quotes.where("identifiant % 100 = 0").selectExpr(
        "* EXCEPT (date_loading)", "date_loading + 1 AS date_loading"
    )
    table = CurrentQuotes(spark, str(tmp_path))
    rows = []

    assert (
        measure_task_metrics(spark, lambda: table.merge(quotes)).shuffled_rows
        < 1.1 * N_QUOTES
    )
    assert (
        measure_task_metrics(
            spark, lambda: table.merge(redelivered_quotes)
        ).shuffled_rows
        < 0.2 * N_QUOTES
    )
    read_metrics = measure_task_metrics(
        spark, lambda: rows.extend(table.read().collect())
    )
    assert read_metrics.shuffled_rows < 0.2 * N_QUOTES
    assert sorted(
        (row.identifiant, row.date_loading.day, len(row.load_dates)) for row in rows
    ) == [(n // 6, 10, 1) if n // 6 % 100 else (n // 6, 11, 2) for n in range(N_QUOTES)]


def test_read_does_not_rescan_or_shuffle_all_merged_keys(
    spark, store, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    quotes = spark.read.parquet(f"{store}/quotes.parquet")
    table = CurrentQuotes(spark, str(tmp_path))
    rows = []
    table.merge(quotes.where("identifiant < 1010"))
    table.merge(quotes.where("identifiant >= 1000"))

    read_metrics = measure_task_metrics(
        spark, lambda: rows.extend(table.read().select("identifiant").collect())
    )

    assert (
        read_metrics.rows_read < 1.5 * N_QUOTES
        and read_metrics.shuffled_rows < 0.02 * N_QUOTES
    )
    assert sorted(row.identifiant for row in rows) == [n // 6 for n in range(N_QUOTES)]


def test_cached_extract_is_not_reparsed(spark, store):
    rows = []
    metrics = measure_task_metrics(
        spark,
        lambda: rows.extend(warehouse.cached_table_extract(spark, store).collect()),
    )
    # The source and its copy are each read once for the first request and once for the refresh.
    assert metrics.rows_read == 4 * N_QUOTES
    assert [row.n_rows for row in rows] == [N_QUOTES] * 3


def test_frozen_price_runs_are_detected_in_bounded_tasks(in_small_tasks):
    runs = in_small_tasks(listings.frozen_price_runs)
    assert [row.n_dates for row in runs] == [6] * (N_QUOTES // 6)


def test_duplicates_are_counted_in_bounded_tasks(in_small_tasks):
    (audit_row,) = in_small_tasks(audits.duplicate_quote_audit)
    assert (audit_row.n_keys, audit_row.n_repeated) == (N_QUOTES, 0)


def test_distinct_keys_are_fetched_in_bounded_tasks(in_small_tasks):
    keys = in_small_tasks(warehouse.sql_source_read)
    assert len(keys) == len(set(keys)) == N_QUOTES
