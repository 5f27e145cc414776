import random

import pytest

from feedgauge.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from feedgauge.operators.graphs import find_connected_components
from feedgauge.sources.local import create_local_dataframe
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_TEXTS, collect_rows, sort_rows, generate_prose


def test_fingerprints_and_groups_match_brute_force(corpus):
    originals = [generate_prose(seed, 600) for seed in range(10, 20)]
    edited = [f"{text} extra{n}" for n in range(3) for text in originals]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *edited, *originals, originals[0].replace("a", "A")]
        )
    )
    fingerprints = {
        doc_id: brute_force.fingerprint(text or "") for doc_id, text in texts.items()
    }
    expected = brute_force.components(fingerprints)
    assert len(set(expected.values())) < len(texts) - 20

    actual = find_near_duplicate_groups(corpus(texts.items())).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == expected


@pytest.mark.parametrize("max_distance", [3, 6])
def test_skewed_shards_preserve_connectivity_without_quadratic_edge_count(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = {
        value - 2**63
        for value in [*fingerprints, *(fingerprints[0] ^ mask for mask in range(256))]
    }

    df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(df, max_distance, block_size=100).distinct().cache()
    actual = dict(find_connected_components(edges).collect())
    expected = brute_force.components(
        {value: value for value in fingerprints}, max_distance
    )
    assert {value: actual.get(value, value) for value in fingerprints} == expected
    assert edges.count() < 12 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(corpus):
    text_a, text_b, text_c = (generate_prose(seed) for seed in range(3))
    rows = [
        (7, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (9, None),
        (8, ""),
    ]
    docs = corpus(rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = [
        (3, text_a, "extra"),
        (3, text_b, "extra"),
        (None, text_c, "extra"),
        (8, "", "extra"),
    ]
    assert collect_rows(deduped.select("doc_id", "text", "key")) == sort_rows(expected)


def test_texts_are_shuffled_once_after_map_side_deduplication(corpus, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped = drop_near_duplicates(
        corpus([(1, generate_prose(1))] * 300 + [(2, generate_prose(2))])
    )
    deduped.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    text_operators = [node.split()[1] for node in plan_nodes if "doc#" in node]
    assert text_operators.count("Exchange") == 1
    assert text_operators.index("WindowGroupLimit") < text_operators.index("Exchange")
    assert collect_rows(deduped.select("doc_id")) == [(1,), (2,)]
