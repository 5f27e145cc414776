"""Tests for the built-in corpus queries and the pipeline, using sample and empty tables."""

from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from feedgauge.llm import queries
from feedgauge.llm.licenses import scan_licenses
from feedgauge.specifications import get_specification
from feedgauge.storage.workspace import stash
from tests.comparison import assert_tables_equal
from tests.llm import brute_force

TABLES = ("documents", "labels", "embeddings")


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def column(store: str, table: str, column_name: str) -> dict:
    rows = pq.read_table(f"{store}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column_name] for row in rows}


@pytest.fixture(scope="module")
def texts(sample_store) -> dict[int, str]:
    return column(sample_store, "documents", "text")


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.quality_verdicts]
)
def test_query_matches_sql_specification(spark, sample_store, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{sample_store}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(get_specification(query)))
    assert_tables_equal(query(spark, sample_store).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "find"),
    [
        (queries.secret_findings, brute_force.secrets),
        (queries.personal_data, brute_force.personal_data),
    ],
)
def test_span_digests_match_brute_force(spark, sample_store, texts, query, find):
    assert dict(
        query(spark, sample_store).select("doc_id", "base_sha256").collect()
    ) == {
        doc_id: digest(",".join(":".join(map(str, span)) for span in find(text)))
        for doc_id, text in texts.items()
    }


def test_round_trip_digests_match_sentencepiece(spark, sample_store, texts):
    reference = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = {
        doc_id: reference.encode(text, add_eos=True) for doc_id, text in texts.items()
    }
    assert sorted(
        map(tuple, queries.piece_round_trips(spark, sample_store).collect())
    ) == [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(reference.decode(ids)),
        )
        for doc_id, ids in sorted(encoded.items())
    ]


def test_repeated_passage_digests_match_brute_force(spark, sample_store, texts):
    assert sorted(
        map(tuple, queries.repeated_passages(spark, sample_store).collect())
    ) == [
        (
            i,
            len(texts[i].encode()),
            len(texts[i].encode()) - len(deduped),
            len(spans),
            digest(deduped),
        )
        for i, (spans, deduped) in brute_force.remove_repeated_spans(texts).items()
    ]


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, sample_store, tmp_path):
    scores = sorted(queries.toxicity_scores(spark, sample_store).collect())
    labels = column(sample_store, "labels", "toxic")
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in held_out) > 0.92 * len(
        held_out
    )

    flipped_labels = labels | {row.doc_id: 1 - labels[row.doc_id] for row in held_out}
    labels_table = pa.table(
        {"doc_id": list(flipped_labels), "toxic": list(flipped_labels.values())}
    )
    pq.write_table(labels_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_store}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == scores


def test_each_pipeline_stage_produces_expected_output(spark, sample_store, texts):
    docs = queries.read_table(spark, sample_store)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stash(stage(spark, docs, sample_store))
        assert result.dtypes == docs.dtypes
        assert result.where("n_chars != length(text)").isEmpty()
        docs = result
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    non_toxic, doc_deduped, span_deduped, masked = stage_outputs

    labels = column(sample_store, "labels", "toxic")
    assert sum(
        (doc_id in non_toxic) != label for doc_id, label in labels.items()
    ) > 0.95 * len(labels)
    groups = brute_force.components(
        {i: brute_force.fingerprint(non_toxic[i]) for i in non_toxic}
    )
    assert doc_deduped == {doc_id: texts[doc_id] for doc_id in groups.values()}
    expected = brute_force.remove_repeated_spans(doc_deduped)
    assert (
        span_deduped
        == {i: data.decode(errors="ignore") for i, (_, data) in expected.items()}
        != doc_deduped
    )
    changed_ids = {
        doc_id for doc_id in span_deduped if masked[doc_id] != span_deduped[doc_id]
    }
    assert changed_ids == {
        doc_id
        for doc_id in span_deduped
        if brute_force.personal_data(span_deduped[doc_id])
    }
    assert not any(brute_force.personal_data(masked[doc_id]) for doc_id in changed_ids)

    _, last_stage = corpus_pipeline.STAGES[-1]
    assert {
        row.doc_id for row in last_stage(spark, docs, sample_store).collect()
    } == set(masked)


def test_empty_tables_produce_empty_results(spark, sample_store, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_store}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    jobs = [
        corpus_pipeline.run,
        queries.near_duplicates,
        queries.nearest_embeddings,
        queries.personal_data,
        queries.piece_round_trips,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.secret_findings,
    ]
    assert [job.__name__ for job in jobs if job(spark, str(tmp_path)).collect()] == []
    docs = queries.read_table(spark, str(tmp_path))
    assert scan_licenses(
        docs.selectExpr("*", "source AS repository", "lang AS path")
    ).isEmpty()
