"""Tests that tables recover from an interruption at each step of a write."""

from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest

from feedgauge.functions.sql import exprs
from feedgauge.sources.local import create_local_dataframe
from feedgauge.sources.stores import FolderStore
from feedgauge.storage import tables, workspace
from feedgauge.storage.filesystem import FileSystem
from feedgauge.storage.tables import AppendOnlyTables, Partitioning
from feedgauge.storage.upserts import BulkUpsertTable, UpsertTable
from feedgauge.storage.versions import VersionedCatalog
from tests.builders import (
    list_data_files,
    make_dataframe,
    collect_sorted_rows,
    count_rows_written,
    write_file,
)
from tests.conftest import Interrupted

SCHEMA = "key int, n bigint, part int"


@pytest.mark.parametrize(
    ("step", "when"),
    [
        ("publish", lambda *args: True),
        ("move", lambda files, source, target: "/rejects/" in target),
        ("move", lambda files, source, target: "part=2" in target),
        ("move", lambda files, source, target: "_appended" in target),
    ],
)
def test_interrupted_append_is_applied_exactly_once(
    spark, tmp_path, interrupt, step, when
):
    rows = [(1, 1, 1), (2, 1, 2)]
    batch = {
        "rows": create_local_dataframe(spark, rows, SCHEMA),
        "rejects": create_local_dataframe(spark, rows[:1], SCHEMA),
    }
    target = AppendOnlyTables(spark, str(tmp_path), {"rows": Partitioning(["part"])})

    interrupt(FileSystem, step, when)
    with pytest.raises(Interrupted):
        target.append("one", batch)
    target.append("one", batch)
    target.append("one", batch)

    assert collect_sorted_rows(target.read("rows", SCHEMA)) == rows
    assert collect_sorted_rows(target.read("rejects", SCHEMA)) == rows[:1]


def make_sum_table(spark, path, partitioned: bool = False) -> UpsertTable:
    def sum_by_key(df):
        return df.groupBy("key", "part").agg(*exprs("sum(n) AS n"))

    keys = ["part", "key"] if partitioned else ["key", "part"]
    return UpsertTable(spark, str(path), SCHEMA, keys, sum_by_key, partitioned)


@pytest.mark.parametrize(
    ("step", "when"),
    [
        ("write_text", lambda files, path, *text: "/_merged/" in path),
        ("write_text", lambda files, path, *text: path.endswith("/_batch")),
        ("publish", lambda *args: True),
        ("publish", lambda files, source, target: "01-" in target.rpartition("/")[2]),
        ("move", lambda files, source, target: "_replaced" in target),
    ],
)
def test_interrupted_upsert_is_applied_exactly_once(
    spark, tmp_path, interrupt, step, when
):
    table = make_sum_table(spark, tmp_path, partitioned=True)
    initial_df = create_local_dataframe(
        spark, [(1, 5, 1), (2, 5, 2), (3, 5, 2), (None, 1, None)], SCHEMA
    )
    updates_df = create_local_dataframe(
        spark, [(2, 1, 2), (4, 1, 3), (None, 1, None)], SCHEMA
    )
    table.upsert("one", initial_df)

    interrupt(FileSystem, step, when)
    with pytest.raises(Interrupted):
        table.upsert("two", updates_df)
        table.compact()
    table.upsert("two", updates_df)
    table.upsert("two", updates_df)
    table.upsert("one", initial_df)

    assert collect_sorted_rows(table.read()) == [
        (None, 2, None),
        (1, 5, 1),
        (2, 6, 2),
        (3, 5, 2),
        (4, 1, 3),
    ]


def test_bulk_upsert_preserves_null_keys_across_interruption_and_compaction(
    spark, tmp_path, interrupt, monkeypatch
):
    schema = "day date, key int, n bigint"
    expected_totals = Counter()
    table = BulkUpsertTable(
        spark,
        str(tmp_path),
        schema,
        ["day", "key"],
        lambda df: df.groupBy("day", "key").sum("n").toDF("day", "key", "n"),
    )

    def upsert_keys(batch_id: str, *keys: tuple) -> None:
        expected_totals.update(keys)
        table.upsert(
            batch_id, create_local_dataframe(spark, [(*key, 1) for key in keys], schema)
        )

    def assert_totals_match() -> None:
        stored_rows = collect_sorted_rows(table.read(), "day", "key", "n")
        assert Counter(stored_rows) == Counter(
            (*key, n) for key, n in expected_totals.items()
        )

    may, june = date(2024, 5, 1), date(2024, 6, 1)
    upsert_keys("first", (may, 1), (may, 2), (may, None), (None, 1), (None, None))
    upsert_keys("odd", (may, None), (None, 1), (None, 1), (june, 1))
    upsert_keys("empty")
    assert_totals_match()

    interrupt(
        FileSystem, "publish", lambda files, source, target: "_replaces" in target
    )
    with pytest.raises(Interrupted):
        upsert_keys("stopped", (may, 1), (june, 1))
    table.upsert("stopped", create_local_dataframe(spark, [(may, 1, 1)], schema))
    assert_totals_match()

    monkeypatch.setattr(table, "_similar_in_size", lambda: table._layers()[1:])
    upsert_keys("compacted", (None, None))
    assert_totals_match()


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    def make_range_df(*range_args):
        return spark.range(*range_args).selectExpr(
            "int(id) AS key", "1L AS n", "0 AS part"
        )

    table = make_sum_table(spark, tmp_path)
    table.upsert("all", make_range_df(100_000))
    base_files = list_data_files(tmp_path)
    for batch_id in range(9):
        table.upsert(str(batch_id), make_range_df(0, 100_000, 10_000))

    # Eight of the batches were compacted into one layer of ten rows.
    assert (
        base_files < list_data_files(tmp_path)
        and count_rows_written(tmp_path, since=base_files) == 20
    )
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 99_990),
        (10, 10),
    ]
    table.compact()
    assert count_rows_written(tmp_path) == 100_000 == table.read().count()


def test_interrupted_swap_leaves_previous_table_readable(spark, tmp_path):
    tables.replace_table(spark.range(2), str(tmp_path), "t")
    (tmp_path / "_replaced").mkdir()
    (tmp_path / "t").rename(tmp_path / "_replaced/t")
    store = FolderStore(spark, str(tmp_path))
    assert store.table("t").count() == 2

    store.replace("t", store.table("t").union(spark.range(1)))
    assert store.table("t").count() == 3 and (tmp_path / "t").exists()


def test_partition_overwrite_keeps_backups_and_loses_no_data_on_failure(
    spark, tmp_path, interrupt
):
    def overwrite_partitions(rows):
        df = create_local_dataframe(spark, rows, SCHEMA)
        tables.replace_partitions(df, str(tmp_path), Partitioning(["part"]))

    def read_rows():
        return collect_sorted_rows(tables.read_or_empty(spark, str(tmp_path), SCHEMA))

    initial_rows = [(1, 1, 1), (2, 1, 2), (3, 1, None)]
    overwrite_partitions(initial_rows)
    interrupt(FileSystem, "publish")
    with pytest.raises(Interrupted):
        overwrite_partitions([(4, 2, 2)])
    overwrite_partitions([])
    assert read_rows() == initial_rows

    overwrite_partitions([(4, 2, 2), (5, 2, None), (6, 2, 3)])
    assert read_rows() == [(1, 1, 1), (4, 2, 2), (5, 2, None), (6, 2, 3)]
    (backup_file,) = tmp_path.glob("_replaced/part=2-*/*.parquet")
    assert collect_sorted_rows(spark.read.parquet(str(backup_file)), "key", "n") == [
        (2, 1)
    ]


@pytest.mark.parametrize(
    ("taken", "expected"),
    [
        ([], "t_v001"),
        (
            ["t_v001", "t_v007_20240101", "t_view", "T_v050", "old_t_v090", "t_x_v060"],
            "t_v008",
        ),
        (["t_v999", "t_v99"], "t_v1000"),
    ],
)
def test_next_version_increments_highest_existing_version(
    spark, tmp_path, taken, expected
):
    reserved_names = make_dataframe(spark, "db_tables", [(name,) for name in taken])
    assert (
        VersionedCatalog(spark, str(tmp_path), reserved_names)
        .next_version("t")
        .table_name
        == expected
    )


def test_failed_publish_leaves_no_output_and_preserves_versions(spark, tmp_path):
    catalog = VersionedCatalog(spark, str(tmp_path))
    first_version = catalog.publish(spark.range(3), "t")
    with pytest.raises(Exception, match="broken source"):
        catalog.publish(
            spark.range(9).where("id < 8 OR raise_error('broken source')"), "t"
        )
    second_version = catalog.publish(spark.range(5), "t", dated=date(2024, 6, 4))

    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "t_v001",
        "t_v002_20240604",
    ]
    assert [
        catalog.read(version.table_name).count()
        for version in (first_version, second_version)
    ] == [3, 5]


def test_versioning_accounts_for_other_writers_in_session_catalog(spark, tmp_path):
    spark.sql("CREATE NAMESPACE shared_with_others")
    catalog = VersionedCatalog(spark, str(tmp_path), namespace="shared_with_others")
    assert catalog.publish(spark.range(3), "t").table_name == "t_v001"
    spark.range(1).write.saveAsTable("shared_with_others.t_v020")
    assert catalog.publish(spark.range(5), "t").table_name == "t_v021"
    assert spark.table("shared_with_others.t_v021").count() == 5

    spark.range(1).write.saveAsTable("in_default_v004")
    assert VersionedCatalog(spark, str(tmp_path)).next_version("in_default").number == 5


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch(spark) as save:
        file, *_ = save(spark.range(3)).inputFiles()
        assert FileSystem(spark, file).exists(file)
    assert not FileSystem(spark, file).exists(file)


def test_descendants_lists_visible_entries_at_given_depth(spark, tmp_path):
    for name in ("top", "a/x:y é", "a/deep/z", "a/.hidden", "_own/x", "b/w"):
        write_file(tmp_path / name)
    for folder in (str(tmp_path), f"{tmp_path.as_uri()}/"):
        entries = FileSystem(spark, folder).descendants(folder, 2)
        assert [
            (*path_parts, entry.is_folder) for path_parts, entry in entries.items()
        ] == [
            ("a", "deep", True),
            ("a", "x:y é", False),
            ("b", "w", False),
        ]


def test_replace_table_rejects_folder_with_unrelated_files(spark, tmp_path):
    unrelated_file = write_file(tmp_path / "results" / "notes.txt", "kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.replace_table(spark.range(1), str(tmp_path), "results")
    assert unrelated_file.exists()


def test_publish_does_not_overwrite_existing_folder(spark, tmp_path):
    for name in ("new", "taken"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).publish(f"{tmp_path}/new", f"{tmp_path}/taken")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    file, *_ = workspace.stash(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def make_mock_session(
    master: str, configured_dir: str | None, active_dir: str | None
) -> Mock:
    session = Mock(conf={"spark.checkpoint.dir": configured_dir})
    session.sparkContext.configure_mock(
        master=master, getCheckpointDir=lambda: active_dir
    )
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_mock_session("yarn", None, None))


@pytest.mark.parametrize(
    ("in_use", "is_set"),
    [(None, True), ("file:/shared2/1", True), ("file:/shared/1", False)],
)
def test_checkpoint_dir_follows_session_config(in_use, is_set):
    session = make_mock_session("yarn", "file:///shared/", in_use)
    assert workspace.get_shared_folder(session) == "file:///shared"
    assert session.sparkContext.setCheckpointDir.called == is_set


def test_local_session_gets_default_checkpoint_dir():
    session = make_mock_session("local[2]", None, None)
    checkpoint_dir = workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
