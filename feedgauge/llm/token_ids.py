"""Encode text with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedgauge.llm import arrays

ID_BYTES = 4

_MAX_CACHED_BYTES = 160 << 20
_BYTES_PER_ENTRY = 160
_WORDS_PER_CALL = 100
_PROBE_TEXT = " Two  words,\n\tand 2 more. It's e.g. this... "


class TextEncoder:
    """Encodes texts as token ids, packed as little-endian unsigned 32-bit integers.

    If the tokenizer discards whitespace and splits words from punctuation, texts are encoded word
    by word using a size-limited cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._known: dict[str, bytes] = {}
        self._n_cached_bytes = 0
        self._is_by_word = self._by_word(pa.array([_PROBE_TEXT])) == [
            self._ids(_PROBE_TEXT).tobytes()
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._is_by_word:
            return self._by_word(texts)
        return [self._ids(text).tobytes() for text in texts.to_pylist()]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        if self._n_cached_bytes > _MAX_CACHED_BYTES:
            self._known, self._n_cached_bytes = {}, 0
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        uncached = [word for word in distinct if word not in self._known]
        self._learn([word for word in uncached if word.isalpha()], self._together)
        self._learn([word for word in uncached if not word.isalpha()], self._apart)
        encoded = pa.array(list(map(self._known.__getitem__, distinct)), pa.binary())
        ids_by_text = arrays.list_array(encoded.take(words.indices), text_offsets)
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _learn(self, words: list[str], encode: Callable) -> None:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids, offsets = encode(batch)
            encoded = arrays.binary_array(ids, offsets * ID_BYTES).to_numpy(
                zero_copy_only=False
            )
            self._known.update(zip(batch, encoded, strict=True))
            self._n_cached_bytes += (
                ids.nbytes + sum(map(len, batch)) + _BYTES_PER_ENTRY * len(batch)
            )

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one space-joined string, at half the cost of ``_apart``.

        Falls back to ``_apart`` unless there is one end-of-word token per word.
        """
        ids = self._ids(" ".join(words))
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends)) if len(ends) == len(words) else self._apart(words)
        )

    def _apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokenized words and return the concatenated ids and per-word offsets."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return np.array(encoding.ids, "<u4"), offsets

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and before any period or comma that follows a letter."""
    data, offsets = arrays.flatten_bytes(texts)
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[:-1] & ~is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pc.ascii_rtrim_whitespace(
        arrays.binary_array(data, boundaries).view(pa.string())
    )
    return words, np.searchsorted(boundaries, offsets)
