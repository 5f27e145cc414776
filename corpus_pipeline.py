"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the input columns. Null text stays null and is packed as an empty
string; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm import pii, queries, repeats, simhash, toxicity
from feedgauge.llm.pii_examples import generate_synthetic_examples
from feedgauge.storage.workspace import stash


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 3) and keep the lowest id in each."""
    return simhash.drop_near_duplicates(docs, shingle_length=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence.

    Documents that become empty are retained.
    """
    return _refresh_char_count(repeats.remove_repeats(docs, min_length=100))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags such as ``[EMAIL]``."""
    return _refresh_char_count(
        pii.mask_pii(docs, pii.train_tagger(generate_synthetic_examples(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2,048-token sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))
