"""Tests for PII detection and masking. All names, numbers and addresses are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.crf import Crf
from feedgauge.llm.pii import find_base_spans, detect_pii, mask_pii, train_tagger
from feedgauge.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.conftest import collect_rows, generate_prose

FRAGMENTS = [
    *"a@._-+ (é1",
    "0",
    "255",
    "256",
    "007",
    "1.2.",
    "b@c.d",
    "4111111111111111",
    "+1 555",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_brute_force(text):
    assert [span[:3] for span in find_base_spans(text)] == brute_force.personal_data(
        text
    )


def test_viterbi_and_forward_backward_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(10, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([2, 5, 1, 4])
    features = rng.integers(10, size=(2, lengths.sum()))
    expected_labels = []
    expected_marginals = []
    expected_counts = np.zeros((3, 3))
    for emissions in np.split(crf.emissions(features), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        padded_paths = np.pad(paths, ((0, 0), (1, 1)))
        label_pairs = padded_paths[:, :-1], padded_paths[:, 1:]
        scores = emissions[range(len(emissions)), paths].sum(1) + crf.transitions[
            label_pairs
        ].sum(1)
        weights = np.exp(scores)
        expected_labels += paths[weights.argmax()].tolist()
        expected_marginals += [
            np.bincount(column, weights / weights.sum()) for column in paths.T
        ]
        np.add.at(expected_counts, label_pairs, weights[:, None] / weights.sum())

    assert crf.decode(features, lengths).tolist() == expected_labels
    actual_marginals, actual_counts = crf.expectations(features, lengths)
    assert np.allclose(actual_marginals, expected_marginals) and np.allclose(
        actual_counts, expected_counts
    )


def test_long_sequence_decoding_matches_standard_viterbi():
    rng = np.random.default_rng(1)
    crf = Crf(rng.normal(size=(500, 4)), rng.normal(size=(4, 4)) + 2 * np.eye(4))
    lengths = np.array([257, 3, 1_500, 256, 512, 700, 1])
    features = rng.integers(500, size=(3, lengths.sum()))
    expected_labels = []
    for emissions in np.split(crf.emissions(features), np.cumsum(lengths)[:-1]):
        scores, paths = crf.transitions[0] + emissions[0], [
            [label] for label in range(4)
        ]
        for emission in emissions[1:]:
            candidate_scores = scores[:, None] + crf.transitions
            scores = candidate_scores.max(axis=0) + emission
            paths = [
                [*paths[prev_label], label]
                for label, prev_label in enumerate(candidate_scores.argmax(axis=0))
            ]
        expected_labels += paths[(scores + crf.transitions[:, 0]).argmax()]
    assert crf.decode(features, lengths).tolist() == expected_labels


@pytest.mark.parametrize("width, n_words", [(4, 256), (4_096, 128)])
def test_spans_are_not_split_at_chunk_boundaries(tagger, width, n_words):
    phrases = {
        "ask Dr. Ada Quill about it": "Ada Quill",
        "lives at 42 Larch Street, it seems": "42 Larch Street",
        "call (555) 010-4477 now": "(555) 010-4477",
    }
    for (phrase, expected), shift in product(phrases.items(), range(4, 44, 4)):
        text = ("and".ljust(width) * n_words)[:-shift] + phrase
        (spans,) = tagger.tag([text])
        assert [text[span.start : span.end] for span in spans] == [expected]


def test_held_out_examples_are_tagged_accurately(spark, tagger):
    examples = generate_synthetic_examples(spark, 1_000, seed=1).collect()
    predictions = tagger.tag([example.text for example in examples])
    n_correct = sum(
        [span[:3] for span in spans] == list(map(tuple, example.spans))
        for example, spans in zip(examples, predictions, strict=True)
    )
    assert n_correct >= 950


def test_masking_combines_tagger_and_pattern_matches(corpus, tagger):
    cases = {
        "😀 ask Dr. Ada Quill about it": "😀 ask Dr. [NAME] about it",
        "lives at 42 Larch Street, born 1980-02-03.": "lives at [ADDRESS], born [BIRTH_DATE].",
        "call (555) 010-4477 or +1 (555) 010-4478 now": "call [PHONE] or [PHONE] now",
        "from 10.0.0.7 as jo.81@mail.example.com\nok": "from [IP] as [EMAIL]\nok",
        "paid with 4111111111111111@example.com": "paid with [EMAIL]",
        "not 4111111111111112 nor 999.1.1.1 in version 2.0.": None,
        "call +1 (555) 010-4478 190.137.223.204 now": "call [PHONE] [IP] now",
        "Is. Whether, it ends": None,
        "Released under the Apache License on 2020-01-02": None,
    }
    masked = mask_pii(corpus(enumerate(cases)), tagger).sort("doc_id").collect()
    assert [row.text for row in masked] == [
        expected or text for text, expected in cases.items()
    ]


def test_clean_and_edge_case_documents_are_unchanged(corpus, odd_rows, tagger):
    docs = corpus(
        [*odd_rows, (60, generate_prose(7, 2_000).title()), (61, "7" * 50_000)]
    )
    assert collect_rows(mask_pii(docs, tagger)) == collect_rows(docs)
    assert [row.spans for row in detect_pii(docs, tagger).collect()] == [
        []
    ] * docs.count()
    assert tagger.tag(["", " "]) == [[], []]


def test_span_offsets_are_correct_when_line_is_tagged_in_chunks(tagger):
    text = "plain words " * 100_000 + "ask Dr. Ada Quill about it"
    _, (span,) = tagger.tag(["first", text])
    assert text[span.start : span.end] == "Ada Quill"


def test_untrained_tagger_detects_only_base_spans(spark, corpus):
    untrained_tagger = train_tagger(generate_synthetic_examples(spark, 0))
    (row,) = detect_pii(
        corpus([(1, "Dr. Ada Quill, a@b.org")]), untrained_tagger
    ).collect()
    assert list(map(tuple, row.spans)) == [("email", 15, 22, True)]
