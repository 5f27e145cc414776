import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from feedgauge.llm.search import Postings, quantise, search_top_k
from tests.llm.conftest import collect_rows, sort_rows

SCHEMA = "vec_id long, embedding array<float>"
SMALL_INTEGERS = st.integers(-9, 9)


@given(
    arrays(np.int64, (20, 6), elements=SMALL_INTEGERS),
    arrays(np.int64, 6, elements=SMALL_INTEGERS),
    st.integers(-200, 300),
)
def test_pruning_retains_all_vectors_meeting_threshold(vectors, query, threshold):
    ids, scores = Postings(np.arange(20), vectors).reaching(query, threshold)
    expected = {
        vec_id: score
        for vec_id, score in enumerate(vectors @ query)
        if score >= threshold
    }
    assert dict(zip(ids, scores, strict=True)) == expected


@pytest.mark.parametrize("shard_size", [90, 5_000])
def test_top_k_matches_brute_force_with_tied_scores(corpus, shard_size):
    embeddings = np.random.default_rng(0).normal(0, 0.2, (1_500, 16)).astype(np.float32)
    embeddings[::3] = embeddings[0]
    vectors = quantise(corpus(enumerate(embeddings.tolist()), SCHEMA))
    actual = search_top_k(
        vectors.where("vec_id % 50 = 0"), vectors, 5, shard_size, block_size=7
    )

    quantised = np.floor(256 * embeddings.astype(float)).astype(int)
    expected = []
    for query_id in range(0, 1_500, 50):
        scores = (quantised @ quantised[query_id]).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    assert collect_rows(actual) == sort_rows(expected)


def test_search_handles_invalid_vectors_and_edge_cases(corpus):
    invalid_embeddings = [None, [1, None], [math.nan, 1], [math.inf, 1], [1e30, 1]]
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [1]),
        (1, [3]),
        (2, []),
        (3, [0, -0.001, 7]),
    ]
    vectors = quantise(
        corpus([*valid_rows, *enumerate(invalid_embeddings, 4), (None, [9, 9])], SCHEMA)
    )
    assert collect_rows(search_top_k(vectors.where("vec_id = 0"), vectors)) == [
        (0, 1, 1, 3 * 256 * 256),
        (0, 2, 2, 0),
        (0, 3, 3, -512),
    ]
    assert (
        search_top_k(vectors.limit(0), vectors).isEmpty()
        and search_top_k(vectors, vectors.limit(0)).isEmpty()
    )
