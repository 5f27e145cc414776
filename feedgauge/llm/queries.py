"""Predefined corpus jobs over a directory of ``documents``, ``labels`` and ``embeddings``."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm import (
    credentials,
    packing,
    pii,
    quality,
    repeats,
    search,
    sentence_pieces,
    simhash,
    toxicity,
)
from feedgauge.llm.documents import format_spans
from feedgauge.llm.pii_examples import generate_synthetic_examples

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Hold out a quarter of the documents to evaluate the toxicity model.
_IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product neighbours of each vector whose id is a multiple of 50."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"))
    return search.search_top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    scanned = credentials.scan_secrets(read_table(spark, data_dir), "source", "doc_id")
    findings = F.col("findings")
    return scanned.select(
        "doc_id",
        *_span_digests(findings, ["assign", "access", "hex"]),
        *_counts(findings, "verdict", ["live", "shared", "example", "placeholder"]),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, ``kept`` flag and rule violations."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = sentence_pieces.PieceModel(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return sentence_pieces.encode(
        read_table(spark, data_dir), model, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using a tagger trained on synthetic examples."""
    tagger = pii.train_tagger(generate_synthetic_examples(spark))
    detections = pii.detect_pii(read_table(spark, data_dir), tagger)
    return detections.select("doc_id", *_span_digests(F.col("spans"), pii.BASE_KINDS))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed 2,048-token training sequences."""
    return packing_plan(read_table(spark, data_dir), tokenizer_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's duplicate passages (100+ bytes) and hash the remaining bytes."""
    return repeats.find_repeats(read_table(spark, data_dir), min_length=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    prediction_expr = f"int(score >= {toxicity.TOXICITY_THRESHOLD}) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{_IS_HOLDOUT} AS held_out", "score", prediction_expr
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT {_IS_HOLDOUT}")
    return toxicity.train_toxicity(read_table(spark, data_dir), labels)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document pieces, replacing token ids with a checksum to avoid shuffling them."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _span_digests(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    base_spans = F.filter(spans, lambda span: span.is_base)
    return [
        *_counts(base_spans, "kind", base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _counts(spans: Column, field: str, values: Sequence[str]) -> list[Column]:
    def count_spans(value: str) -> Column:
        return F.size(F.filter(spans, lambda span: span[field] == value))

    return [count_spans(value).cast("long").alias(f"n_{value}") for value in values]
