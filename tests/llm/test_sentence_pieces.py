from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedgauge.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from feedgauge.llm.sentence_pieces import PieceModel, decode, encode
from tests.llm.conftest import collect_rows, sort_rows, generate_prose

FRAGMENTS = st.one_of(
    st.text(max_size=6),
    st.text("aeinrst ", max_size=12),
    st.builds(
        str.__mul__,
        st.sampled_from([" ", "▁", "-", "ab", "\n", "é"]),
        st.integers(1, 300),
    ),
)
TOKEN_IDS = st.one_of(st.integers(0, 2), st.integers(3, 270), st.integers(0, 31_999))


@cache
def models() -> tuple[PieceModel, SentencePieceProcessor]:
    path = resolve_tokenizer_path(PIECE_MODEL)
    return PieceModel(path), SentencePieceProcessor(model_file=path)


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=6).map("".join), min_size=1, max_size=4))
def test_encode_matches_sentencepiece(texts):
    model, reference = models()
    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, add_eos=True
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TOKEN_IDS, max_size=8), min_size=1, max_size=4))
def test_decode_matches_sentencepiece(encoded):
    model, reference = models()
    decoded = model.decode(pa.array(encoded, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [reference.decode(ids) for ids in encoded]


def test_document_round_trip_matches_sentencepiece(corpus, odd_rows):
    model, reference = models()
    rows = [*odd_rows, (60, generate_prose(5, 5_000).replace(" ", ""))]
    expected_ids = [
        (doc_id, reference.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    expected_texts = sort_rows(
        (doc_id, reference.decode(ids)) for doc_id, ids in expected_ids
    )

    encoded = encode(corpus(rows), model, with_decoded=True).cache()
    assert collect_rows(encoded.drop("decoded")) == sort_rows(expected_ids)
    assert (
        collect_rows(encoded.drop("ids"))
        == collect_rows(decode(encoded, model))
        == expected_texts
    )


def test_decode_ignores_null_ids(corpus):
    encoded = corpus(
        [(1, None), (2, [None, 264]), (3, [])], "doc_id long, ids array<int>"
    )
    assert collect_rows(decode(encoded, models()[0])) == [(1, ""), (2, "a"), (3, "")]
