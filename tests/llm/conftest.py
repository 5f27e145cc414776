"""Fixtures and helpers for small test corpora. All text is synthetic."""

import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from feedgauge.sources.local import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key doc row version spans score fingerprint kept bytes length shard copy words".split()

_SYLLABLES = (
    "an ber co di en fa gu hel in jo ka lé mo nu or pi ra st th ul ven wü".split()
)


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    separators = [" ", ". ", ".\n"]
    return "".join(
        generate_word() + rng.choices(separators, [30, 2, 1])[0] for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "İ ÉÀ ß 𝄞😀 漢字 \x00 a b c é ▁ � <s> <|endoftext|>",
    "a" * 3_000,
    " " * 700 + "indented",
    "the same three " * 200,
    generate_prose(1, 30_000),
]


@pytest.fixture
def corpus(spark) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition DataFrames of ``(doc_id, text)`` plus extra columns."""

    def make_corpus(rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
        extra_cols = [f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
        return (
            create_local_dataframe(spark, rows, schema)
            .repartition(3)
            .selectExpr("*", *extra_cols)
        )

    return make_corpus


@pytest.fixture
def odd_rows() -> list[tuple]:
    """Return edge-case rows, plus a duplicated row, another text with its ID, and a null-ID row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_prose(2)),
        (50, generate_prose(2)),
        (50, generate_prose(3)),
        (None, generate_prose(4)),
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
