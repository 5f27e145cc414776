from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgauge.llm.grouping_search import Island, bin_count_lower_bound
from feedgauge.llm.packing import (
    SearchConfig,
    tokenize_into_pieces,
    pack_pieces,
    build_sequences,
)
from feedgauge.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from feedgauge.llm.token_ids import TextEncoder
from feedgauge.sources.local import create_local_dataframe
from tests.llm.conftest import collect_rows, sort_rows


def generate_triplet_sizes(n_bins: int) -> np.ndarray:
    """Generate size triplets that exactly fill bins of capacity 1,000, a hard case for best fit."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, n_bins)
    medium = rng.integers(250, (1_000 - large) // 2)
    return np.concatenate([large, medium, 1_000 - large - medium])


def assert_contiguous_packing(pieces: list, capacity: int) -> int:
    """Assert that pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(corpus, odd_rows, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rows = [
        *odd_rows,
        (60, "a " * 2_047),
        (61, "a " * 2_048),
        (62, "it 's ΟΔΟΣ ́x\x1cy"),
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 2_048)):
            piece_tokens = ids[start : start + 2_048]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert collect_rows(
        tokenize_into_pieces(corpus(rows), resolve_tokenizer_path(name))
    ) == sort_rows(expected)


def test_per_word_encoding_matches_full_text_tokenization():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    encoder = TextEncoder(tokenizer.to_str())
    edge_cases = [*"aS.,' \n\x0bİΣé\u0301\xa07", "'ll", "word", "<|endoftext|>"]
    fragments = st.lists(st.sampled_from(edge_cases) | st.text(max_size=2), max_size=15)

    @settings(deadline=None, max_examples=400)
    @given(st.lists(fragments.map("".join), min_size=1, max_size=3))
    def assert_encodings_match(texts):
        assert [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    assert_encodings_match()


def test_sequences_contain_each_piece_at_its_offset(corpus, odd_rows):
    pieces = tokenize_into_pieces(
        corpus(odd_rows), resolve_tokenizer_path(PACKING_TOKENIZER), capacity=512
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS shard", "'old' AS offset"), 512
    ).cache()
    assert collect_rows(packed.select(*pieces.columns)) == collect_rows(pieces)
    assert_contiguous_packing(packed.collect(), 512)
    ids_by_sequence = {
        row.sequence_id: row.ids for row in build_sequences(packed).collect()
    }
    assert all(
        ids_by_sequence[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed.collect()
    )


def test_island_search_beats_best_fit_and_is_independent_of_partitioning(spark):
    sizes = generate_triplet_sizes(40)
    rows = [(doc_id, 0, size) for doc_id, size in enumerate(sizes.tolist())]
    pieces = create_local_dataframe(spark, rows, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces.repartition(5), 1_000).collect()
    n_best_fit_bins = Island(sizes, 1_000, [0]).founder(disorder=0).max() + 1
    assert 40 <= assert_contiguous_packing(packed, 1_000) < n_best_fit_bins
    assert collect_rows(pack_pieces(pieces.coalesce(1), 1_000)) == sort_rows(packed)

    sharded = pack_pieces(pieces, 1_000, SearchConfig(shard_size=30)).collect()
    assert len(sharded) == len(rows) and assert_contiguous_packing(sharded, 1_000) < 50


def test_each_shard_is_packed_in_its_own_partition(spark):
    pieces = spark.range(800).selectExpr("id AS doc_id", "0 AS piece", "5L AS length")
    packed = pack_pieces(pieces, 10, SearchConfig(shard_size=100))
    partition_shard_pairs = set(
        packed.selectExpr(
            "spark_partition_id()", "shiftright(sequence_id, 32)"
        ).collect()
    )
    assert len(partition_shard_pairs) == len(dict(partition_shard_pairs)) == 8


def test_lower_bound_accounts_for_items_that_cannot_share_a_bin():
    assert bin_count_lower_bound(np.array([6, 6, 6]), 10) == 3
    assert bin_count_lower_bound(np.array([7, 7, 4, 4, 4]), 10) == 4
    assert bin_count_lower_bound(generate_triplet_sizes(25), 1_000) == 25


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 10"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 11)], "doc_id long, piece int, length long"
            ),
            10,
        )
