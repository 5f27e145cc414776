"""Tests that each streaming job recovers when restarted after a mid-batch failure."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedgauge.sources import landing
from feedgauge.sources.stores import FolderStore
from feedgauge.specifications import prepend_shared_definitions
from feedgauge.storage.filesystem import FileSystem
from feedgauge.storage.upserts import UpsertTable
from feedgauge.streaming import quotes as quote_jobs
from feedgauge.streaming.deliveries import FolderIngest, ListingIngest
from feedgauge.streaming.inputs import replay, watch_folder
from feedgauge.streaming.job import StreamJob
from feedgauge.streaming.runs import RunStatus
from feedgauge.warehouse.shards import write_shards
from tests.builders import (
    make_arrow_table,
    list_data_files,
    deliver_quotes,
    make_dataframe,
    make_quote,
    collect_sorted_rows,
    count_rows_written,
    write_store,
)
from tests.comparison import assert_tables_equal, run_sql


class Inbox:
    """Input folder for streaming tests. Each added file becomes one micro-batch."""

    def __init__(self, folder: Path, table: str):
        self._folder = folder / "inbox"
        self._folder.mkdir()
        self._table = table
        self._numbers = count()

    def add(self, *rows) -> None:
        path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), path)

    def feed(self, job: StreamJob):
        return job.catch_up(watch_folder(job.spark, str(self._folder), self._table, 1))

    def feed_after_a_failure(self, job: StreamJob):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            self.feed(job)
        return self.feed(job)


def marks_batch_merged(files, path, *text) -> bool:
    return "/_merged/" in path


@pytest.mark.parametrize("table", ["counts", "day_sets"])
def test_late_and_duplicate_quotes_are_counted_exactly_once(
    spark, tmp_path, interrupt, table
):
    instruments = make_dataframe(spark, "instruments", [(1, 2), (2, 2)])
    job = quote_jobs.DailyCoverage(spark, str(tmp_path), instruments)
    inbox = Inbox(tmp_path, "quotes")
    inbox.add(make_quote("2023-06-05", 1), make_quote("2024-06-03", 1))
    inbox.feed(job)

    inbox.add(
        make_quote("2023-06-05", 1),
        make_quote("2023-06-05", 2),
        make_quote("2023-06-05", 9),
    )
    interrupt(
        FileSystem, "publish", lambda files, source, target: f"/{table}/" in target
    )
    counts = inbox.feed_after_a_failure(job)

    expected = [(date(2023, 6, 5), 2), (date(2024, 6, 3), 1)]
    assert collect_sorted_rows(counts, "quote_date", "n_instruments") == expected


@pytest.mark.parametrize(
    "failure", [(UpsertTable, "put"), (FileSystem, "write_text", marks_batch_merged)]
)
def test_new_listings_are_emitted_exactly_once(spark, tmp_path, interrupt, failure):
    job = quote_jobs.ListingRegistry(spark, str(tmp_path))
    inbox = Inbox(tmp_path, "quotes")
    inbox.add(make_quote("2024-06-03", 1, prices={"cours_cloture_trade": 5.0}))
    inbox.feed(job)

    inbox.add(
        make_quote("2024-05-01", 1, prices={"cours_cloture_trade": 9.0}),
        make_quote("2024-06-04", 2),
    )
    interrupt(*failure)
    registry = inbox.feed_after_a_failure(job)

    assert collect_sorted_rows(
        registry, "instrument_id", "first_date", "last_date", "last_close"
    ) == [
        (1, date(2024, 5, 1), date(2024, 6, 3), 5.0),
        (2, date(2024, 6, 4), date(2024, 6, 4), 1.0),
    ]
    assert collect_sorted_rows(job.new_listings(), "instrument_id") == [(1,), (2,)]


def test_small_batch_writes_only_changed_rows(spark, tmp_path):
    instruments = make_dataframe(spark, "instruments", [(n, 2) for n in range(5_000)])
    quotes = [make_quote("2024-06-03", n) for n in range(5_000)]
    late_quotes = [make_quote("2024-05-31", n) for n in range(0, 5_000, 500)]
    start_lines = [(n, 1, "start") for n in range(5_000)]
    end_lines = [(n, 2, "end") for n in range(0, 5_000, 500)]
    cases = [
        (
            quote_jobs.DailyCoverage(spark, f"{tmp_path}/a", instruments),
            "quotes",
            quotes,
            late_quotes,
            11,
        ),
        (
            quote_jobs.ListingRegistry(spark, f"{tmp_path}/b"),
            "quotes",
            quotes,
            late_quotes,
            10,
        ),
        (RunStatus(spark, f"{tmp_path}/c"), "run_logs", start_lines, end_lines, 10),
    ]
    for job, table, initial_rows, batch, n_changed in cases:
        root = Path(job.root)
        root.mkdir()
        inbox = Inbox(root, table)
        inbox.add(*initial_rows)
        inbox.feed(job)
        inbox.add(*batch)
        existing_files = list_data_files(root)
        inbox.feed(job)
        assert (
            existing_files < list_data_files(root)
            and count_rows_written(root, since=existing_files) == n_changed
        )


def test_late_quote_merges_two_sessions(spark, tmp_path, interrupt):
    job = quote_jobs.FeedSessions(spark, str(tmp_path))
    inbox = Inbox(tmp_path, "quotes")
    inbox.add(make_quote("2024-06-01"), make_quote("2024-06-09"))
    assert collect_sorted_rows(inbox.feed(job), "n_dates", "stopped") == [
        (1, False),
        (1, True),
    ]

    inbox.add(make_quote("2024-06-05"))
    interrupt(quote_jobs, "replace_table")
    sessions = inbox.feed_after_a_failure(job)

    assert collect_sorted_rows(sessions) == [
        ("actions", 10, date(2024, 6, 1), date(2024, 6, 9), 3, False)
    ]


def test_state_partitions_are_set_without_changing_session_config(spark, tmp_path):
    job = quote_jobs.FeedSessions(spark, str(tmp_path))
    inbox = Inbox(tmp_path, "quotes")
    inbox.add(make_quote("2024-06-01"))
    stream = watch_folder(spark, f"{tmp_path}/inbox", "quotes")
    job.start(stream, state_partitions=2).awaitTermination()
    assert len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_status_counts_lines_and_emits_alerts_exactly_once(
    spark, tmp_path, interrupt
):
    # These log lines are synthetic test data.
    job = RunStatus(spark, str(tmp_path))
    inbox = Inbox(tmp_path, "run_logs")
    inbox.add(
        (1, 5, "x ERROR: second"), (2, 1, "fine"), (3, 1, "ERROR without a colon")
    )
    inbox.feed(job)

    inbox.add((1, 2, "ERROR: first"), (2, 2, "ERROR: now"))
    interrupt(FileSystem, "write_text", marks_batch_merged)

    assert collect_sorted_rows(inbox.feed_after_a_failure(job)) == [
        (1, "ERROR", 2, "ERROR: first", 2, "x ERROR: second"),
        (2, "ERROR", 2, "ERROR: now", 2, "ERROR: now"),
        (3, "SUCCESS", None, None, 1, "ERROR without a colon"),
    ]
    assert collect_sorted_rows(job.alerts(), "log_id") == [(1,), (2,)]


def test_new_files_are_ingested_exactly_once(spark, tmp_path, interrupt):
    # These files, including the malformed line, are synthetic test data.
    supplier_dir = tmp_path / "in/one"
    line = "actions,europe,2024-06-10,1,10,5,,,"
    job = FolderIngest(spark, f"{tmp_path}/out", str(tmp_path), ["in/one"])
    deliver_quotes(supplier_dir, "2024-06-10", line, "cut off")
    final_file = deliver_quotes(supplier_dir, "2024-06-11", line, line, line)
    temp_file = final_file.rename(f"{final_file}.tmp")
    assert collect_sorted_rows(
        job.catch_up(job.arrivals()), "n_lines", "n_accepted"
    ) == [(2, 1)]

    temp_file.rename(final_file)
    interrupt(FileSystem, "move", lambda files, source, target: "_ledger" in target)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        job.catch_up(job.arrivals())

    assert collect_sorted_rows(
        job.catch_up(job.arrivals()), "n_lines", "n_accepted"
    ) == [(2, 1), (3, 3)]
    assert job.table.rows().count() == 4
    assert collect_sorted_rows(job.table.quarantine(), "line", "fault") == [
        ("cut off", "malformed")
    ]


def test_batch_scans_only_new_files_including_hidden_ones(spark, tmp_path, monkeypatch):
    # These files are synthetic test data.
    supplier_dir = tmp_path / "one"
    line = "actions,europe,2024-06-10,1,10,5,,,"
    job = FolderIngest(spark, f"{tmp_path}/out", str(tmp_path), ["one"])
    deliver_quotes(supplier_dir, "2024-06-10", line)
    job.catch_up(job.arrivals())
    new_file = deliver_quotes(supplier_dir, "2024-06-11", line, line)
    hidden_file = deliver_quotes(supplier_dir, "2024-06-12", line, line, line)
    hidden_file = hidden_file.rename(hidden_file.with_name(f"_{hidden_file.name}"))
    scanned_names = []
    monkeypatch.setattr(
        landing, "parts_of", lambda _, file: scanned_names.append(file.name) or [file]
    )

    assert collect_sorted_rows(job.catch_up(job.arrivals()), "n_accepted") == [
        (1,),
        (2,),
        (3,),
    ]
    assert scanned_names == [hidden_file.name, new_file.name]


def test_files_are_ingested_from_file_listing_stream(spark, awkward_store, tmp_path):
    store = FolderStore(spark, awkward_store)
    ledger = ListingIngest(store, str(tmp_path)).catch_up(
        replay(store, "delivery_files", 2)
    )
    sql = """SELECT file_id, count(*) FILTER (is_valid) AS n_accepted FROM quote_lines
        WHERE file_name LIKE '%.csv' GROUP BY ALL"""
    expected = run_sql(prepend_shared_definitions(sql), awkward_store)
    assert_tables_equal(ledger.select("file_id", "n_accepted").toArrow(), expected)


@pytest.mark.parametrize("sharded", [False, True])
def test_replay_emits_all_rows_across_multiple_batches(spark, tmp_path, sharded):
    rows = [make_quote(date(year, 1, 1)) for year in range(2000, 2024)]
    if sharded:
        write_shards(make_dataframe(spark, "quotes", rows), str(tmp_path))
    else:
        write_store(tmp_path, quotes=rows)
    job = quote_jobs.FeedSessions(spark, f"{tmp_path}/live")

    query = job.start(replay(FolderStore(spark, str(tmp_path)), "quotes", n_batches=3))
    query.awaitTermination()

    assert len(query.recentProgress) == 3
    assert job.read().where("asset_class = 'actions'").count() == len(rows)
