import random

import pytest

from feedgauge.llm.compression import DictionaryPair, WordEncoder
from feedgauge.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from feedgauge.sources.local import create_local_dataframe
from tests.llm.conftest import collect_rows, generate_prose

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grobnik", "Snurfle!", "zärkwad", "plonk"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_only_dictionary_word_prefixes_yield_compression_savings():
    dictionaries = DictionaryPair(
        WordEncoder(), ["grob", "grobnik "], ["kind", "kindly "]
    )
    texts = [
        "a Grobnik, here",
        "be kindly now",
        "agrobnik grow kin",
        "",
        None,
        "x " * 9 + "grobs",
    ]
    savings, text_indices = dictionaries.savings(texts, n_words=4)
    assert text_indices[savings > 0].tolist() == [0, 5]
    assert text_indices[savings < 0].tolist() == [1]


def test_held_out_documents_are_classified_accurately(spark, corpus, odd_rows):
    docs = corpus(
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_prose(n))
        for n in range(100, 700)
    )
    labels = [(n, int(n % 5 == 0)) for n in range(100, 500)]
    invalid_labels = [(None, 1), (101, None), (9_999, 1), labels[0]]
    model = train_toxicity(
        docs,
        create_local_dataframe(spark, labels + invalid_labels, LABELS_SCHEMA),
        max_examples=200,
    )

    held_out = score_toxicity(docs.where("doc_id >= 500"), model).collect()
    assert sum((score >= 0.3) != (doc_id % 5 == 0) for doc_id, score in held_out) <= 2
    edge_cases = corpus(odd_rows)
    assert collect_rows(
        drop_toxic(edge_cases.union(corpus([(60, generate_toxic_text(0))])), model)
    ) == collect_rows(edge_cases)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_stay_low_without_toxic_training_examples(spark, corpus, labels):
    docs = corpus([(1, generate_prose(1)), (2, generate_toxic_text(2)), (3, None)])
    scored = score_toxicity(
        docs, train_toxicity(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert [0 < row.score < 0.1 for row in scored.collect()] == [True] * 3
