import random

import pytest

from feedgauge.llm.ranking import rank_ties
from feedgauge.llm.repeats import find_repeats, remove_repeats
from feedgauge.llm.spans import merge_spans
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_TEXTS, collect_rows, sort_rows, generate_prose
from tests.task_metrics import measure_task_metrics


@pytest.fixture
def many_boundaries(set_conf):
    """Force runs of equal keys to cross both Arrow batch and partition boundaries."""
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def assert_equals_brute_force(
    corpus, texts: list, window: int, stride: int | None = None
):
    actual = find_repeats(corpus(enumerate(texts, -5)), window, stride).collect()
    assert {row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in actual} == (
        brute_force.remove_repeated_spans(dict(enumerate(texts, -5)), window)
    )


def test_duplicates_edits_and_variable_length_passages_match_brute_force(corpus):
    long_text = EDGE_CASE_TEXTS[-1]
    source = generate_prose(20, 400).encode("ascii", "ignore").decode()
    passages = [
        f"{generate_prose(n, 9)}<{source[7 * n : 8 * n]}>{generate_prose(-n, 9)}"
        for n in range(95, 125)
    ]
    edits = [f"{source[:pos]}#{source[pos + 1 :]}" for pos in range(50, 2_000, 177)]
    cross_block_text = long_text.encode()[65_480:65_590].decode(errors="ignore")
    texts = [
        *passages[::2],
        *EDGE_CASE_TEXTS,
        source,
        *passages[1::2],
        *edits,
        source,
        cross_block_text,
    ]
    assert_equals_brute_force(
        corpus, [*texts, source[:99], source[:100], long_text[40_000:]], 100
    )


@pytest.mark.parametrize(("window", "stride"), [(11, 1), (17, 3), (13, 7)])
def test_dense_overlapping_repeats_match_brute_force(
    corpus, many_boundaries, window, stride
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("aab", k=rng.randrange(120))) for _ in range(40)]
    assert_equals_brute_force(corpus, texts, window, stride)


def test_remove_repeats_keeps_utf8_valid_and_handles_nulls_and_duplicate_rows(corpus):
    passage = generate_prose(21, 40)
    # The removed span starts inside "ĩ" and ends inside "è"; each shares a byte with "é".
    rows = [
        (1, f"é{passage}é"),
        (1, f"é{passage}é"),
        (2, f"aĩ{passage}èb"),
        (None, passage),
    ]
    docs = corpus([*rows, (3, None)])
    cleaned = remove_repeats(docs)
    assert cleaned.dtypes == docs.dtypes
    expected = [*rows[:2], (2, "ab"), (None, passage), (3, None)]
    assert collect_rows(cleaned.select("doc_id", "text")) == sort_rows(expected)


@pytest.mark.parametrize("batch_size", ["1", "37"])
def test_hot_key_has_same_rank_across_partitions(
    spark, many_boundaries, set_conf, batch_size
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    df = spark.range(900).selectExpr("IF(id % 3 = 0, 400, id DIV 2) AS key", "id")
    ranked = sorted(
        rank_ties(df, ["key"]).collect(), key=lambda row: (row.rank, row.id)
    )
    ids_by_key: dict[int, list] = {}
    for key, row_id in sorted(df.collect()):
        ids_by_key.setdefault(key, []).append(row_id)
    tied_groups = [row_ids for row_ids in ids_by_key.values() if len(row_ids) > 1]
    assert [(row.id, row.is_first) for row in ranked] == [
        (row_id, row_id == row_ids[0]) for row_ids in tied_groups for row_id in row_ids
    ]
    assert len({row.rank for row in ranked}) == len(tied_groups)


def test_passage_repeated_in_many_contexts_matches_brute_force(corpus):
    rng = random.Random(3)
    passage = rng.randbytes(48).hex()

    def generate_context() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(400)))

    texts = [f"{generate_context()}{passage}{generate_context()}" for _ in range(900)]
    assert_equals_brute_force(corpus, texts, 100)


def test_find_repeats_avoids_shuffling_one_row_per_segment(spark, corpus):
    rng = random.Random(5)
    docs = corpus([(doc_id, rng.randbytes(10_000).hex()) for doc_id in range(50)])
    assert (
        measure_task_metrics(spark, lambda: find_repeats(docs).collect()).shuffled_rows
        < 1_000
    )


def test_merges_nested_and_adjacent_spans_without_shuffling_one_row_per_span(spark):
    adjacent = spark.range(30_000).selectExpr("id % 2", "0", "int(id DIV 2 * 10)", "10")
    nested = spark.sql(
        "VALUES (2L, 0, 0, 900), (2L, 0, 5, 9), (2L, 0, 50, 9), (2L, 0, 901, 9)"
    )
    spans = adjacent.union(nested).toDF("doc_id", "version", "start", "length")
    actual = []
    metrics = measure_task_metrics(
        spark, lambda: actual.extend(merge_spans(spans).collect())
    )
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == {
        0: [(0, 150_000)],
        1: [(0, 150_000)],
        2: [(0, 900), (901, 910)],
    }
    assert metrics.shuffled_rows < 1_000
