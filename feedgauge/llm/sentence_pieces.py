"""SentencePiece BPE encoding and decoding, vectorised over batches of documents.

No piece spans a word and its trailing spaces, so each batch is split into words and BPE merges run
once per distinct word. The sentencepiece library is only used to load and validate the model.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from feedgauge.llm import arrays
from feedgauge.llm.documents import text_or_empty
from feedgauge.llm.merges import MergeTable

_SPACE_MARK = "▁"
_BATCH_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 20


class PieceModel:
    """A byte-fallback BPE model that adds a prefix space and applies no other normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self._size = model.get_piece_size()
        self._end_id = model.eos_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._is_control = np.array([model.is_control(i) for i in range(self._size)])
        vocab = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in range(self._size)
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))
        }
        code_point_to_id = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        self._characters = pd.Index(list(code_point_to_id), dtype=np.int64)
        self._character_ids = np.array(list(code_point_to_id.values()))

        scores = np.array([model.get_score(i) for i in range(self._size)])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._merges = MergeTable(
            {
                (vocab[piece[:split]], vocab[piece[split:]]): (ranks[i], i)
                for piece, i in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            }
        )

        id_to_bytes = {i: piece.encode() for piece, i in vocab.items()}
        self._has_space = np.array(
            [id_to_bytes.get(i, b"")[:1] == b" " for i in range(self._size)]
        )
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._surfaces = pa.array([id_to_bytes.get(i, b"") for i in range(self._size)])

        probe = "  Unsupported ﬁles\tnormalise  \U0010fffd this, or segment otherwise "
        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if spans_words or self.encode(pa.array([probe]))[0].as_py()[
            :-1
        ] != model.encode(probe):
            raise ValueError(
                f"{model_file} is not a byte-fallback BPE model without normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids followed by the EOS id."""
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        offsets = ids_per_word.offsets.to_numpy()[text_offsets]
        ids = np.insert(ids_per_word.values.to_numpy(), offsets[1:], self._end_id)
        return arrays.list_array(ids, offsets + np.arange(len(offsets)))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each id list, dropping control ids and replacing each invalid byte with U+FFFD."""
        ids = encoded.flatten().to_numpy()
        offsets = arrays.lengths_to_offsets(encoded.value_lengths().to_numpy())
        is_control = self._is_control[ids]
        # Bytes separated by a control id must not combine into one character.
        run_offsets = np.union1d(offsets, np.flatnonzero(is_control))
        byte_runs = pc.binary_join(
            arrays.list_array(self._surfaces.take(ids), run_offsets), b""
        )
        runs_by_text = arrays.list_array(
            _decode_utf8(byte_runs), np.searchsorted(run_offsets, offsets)
        )
        texts = pc.binary_join(runs_by_text, "")

        content_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = content_positions[
            np.searchsorted(content_positions, offsets[:-1])
        ]
        has_prefix_space = first_positions < offsets[1:]
        has_prefix_space[has_prefix_space] = self._has_space[
            ids[first_positions[has_prefix_space]]
        ]
        return pc.if_else(has_prefix_space, pc.utf8_slice_codeunits(texts, 1), texts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = arrays.code_points(
            arrays.flatten_bytes(words)[0].tobytes().decode()
        ).astype(np.int64)
        char_indices = self._characters.get_indexer(code_points)
        # Out-of-vocabulary characters get temporary ids beyond the vocabulary during merging.
        symbols = np.where(
            char_indices >= 0,
            self._character_ids[char_indices],
            self._size + code_points,
        )
        symbols, lengths = self._merges.apply(symbols, pc.utf8_length(words).to_numpy())

        is_oov = symbols >= self._size
        oov_code_points = symbols[is_oov] - self._size
        n_ids = np.ones(len(symbols), np.int64)
        n_ids[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        fallback_bytes = (
            oov_code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(symbols, n_ids).astype(np.int32)
        ids[ids >= self._size] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return arrays.list_array(
            ids, arrays.lengths_to_offsets(n_ids)[arrays.lengths_to_offsets(lengths)]
        )


def encode(docs: DataFrame, model: PieceModel, with_decoded: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and EOS-terminated token ``ids``. Empty text yields only EOS.

    ``with_decoded`` adds a ``decoded`` column with the round-tripped text in the same pass.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["text"], _BATCH_BYTES):
                ids = model.encode(batch["text"][chunk])
                decoded = {"decoded": model.decode(ids)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``.

    Null lists decode to empty strings, null ids are skipped, and out-of-vocabulary ids raise.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_size(
                batch["ids"].value_lengths().to_numpy(), _IDS_PER_BATCH
            ):
                text = model.decode(batch["ids"][chunk])
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "text": text})

    ids_expr = "CAST(coalesce(array_compact(ids), array()) AS array<int>) AS ids"
    df = encoded.selectExpr("bigint(doc_id) AS doc_id", ids_expr)
    return df.mapInArrow(decode_batches, "doc_id long, text string")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and each text's offset into the word array."""
    data, offsets = arrays.flatten_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + arrays.lengths_to_offsets(is_non_empty)
    is_word_start = data == ord(" ")
    is_word_start[1:] &= ~is_word_start[:-1]
    is_word_start[offsets[:-1][is_non_empty]] = True
    starts = np.flatnonzero(is_word_start)
    return arrays.binary_array(data, np.append(starts, len(data))), np.searchsorted(
        starts, offsets
    )


def _decode_utf8(byte_runs: pa.Array) -> pa.Array:
    try:
        return byte_runs.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            run.decode(errors="surrogateescape") for run in byte_runs.to_pylist()
        )
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped]
        )
