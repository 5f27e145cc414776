"""Compare how well two zstandard dictionaries compress the windows of a text.

A discriminative word saves only a few bytes, and spurious matches inside other words would save as
many. Texts are therefore encoded so that a match can only begin at the start of a word: each
character becomes a two-byte running checksum of the word prefix ending at that character.
"""

from collections.abc import Collection, Sequence

import numpy as np
import zstandard

from feedgauge.llm import arrays

# The minimum zstandard match is six bytes, or three encoded characters.
MIN_MATCH_LENGTH = 3

_SPACE = ord(" ")
_BMP_SIZE = 1 << 16
# Zero padding after each window; otherwise zstandard would store such short inputs uncompressed.
_PADDING = 16


class WordEncoder:
    """Normalises texts to lower-case words and encodes them as checksums for compression."""

    def __init__(self):
        characters = map(chr, range(_BMP_SIZE))
        folded = [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters]
        self._folded = np.array(folded, np.uint16)
        self._terms = np.random.RandomState(0).permutation(_BMP_SIZE).astype(np.uint16)

    def words(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all words, each followed by one space, and the text offsets."""
        texts = [f"{text or ''} " for text in texts]
        code_points = arrays.code_points("".join(texts))
        code_points = np.where(
            code_points < _BMP_SIZE,
            self._folded.take(code_points, mode="clip"),
            code_points,
        )
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        indices = np.flatnonzero(keep_mask)
        return code_points[indices], np.searchsorted(
            indices, arrays.lengths_to_offsets([len(t) for t in texts])
        )

    def checksums(self, words: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(self._terms.take(words.astype(np.uint16)), dtype="<u2")
        word_ends = np.flatnonzero(words == _SPACE)
        word_start_sums = np.insert(prefix_sums[word_ends], 0, 0)[:-1]
        return prefix_sums - np.repeat(word_start_sums, np.diff(word_ends, prepend=-1))

    def of_beginning(self, prefix: str) -> bytes:
        """Encode a word prefix, which may include the word's trailing space."""
        terms = self._terms.take(arrays.code_points(prefix).astype(np.uint16))
        return np.cumsum(terms, dtype="<u2").tobytes()


class DictionaryPair:
    """Compression dictionaries for two classes, built from their discriminative word prefixes.

    Both have the same layout, and each masks the other's entries from the character at which they
    become discriminative. Text typical of neither class compresses to exactly the same length.
    """

    def __init__(
        self, encoder: WordEncoder, first: Collection[str], second: Collection[str]
    ):
        self._spelling = encoder
        full_first, masked_first = self._entries(set(first))
        full_second, masked_second = self._entries(set(second))
        self.contents = full_first + masked_second, masked_first + full_second

    def savings(
        self, texts: Sequence[str | None], n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bytes saved by the first dictionary and the text index per ``n_words`` window."""
        words, offsets = self._spelling.words(texts)
        word_offsets = np.append(0, np.flatnonzero(words == _SPACE) + 1)
        first_words = np.searchsorted(word_offsets, offsets)
        n_windows = -(-np.diff(first_words) // n_words)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        window_indices = arrays.concat_ranges(np.zeros_like(n_windows), n_windows)
        bounds = np.append(
            word_offsets[first_words[text_indices] + window_indices * n_words],
            len(words),
        )

        padded_bounds = bounds + _PADDING * np.arange(len(bounds))
        padded = np.zeros(padded_bounds[-1], "<u2")
        padded[arrays.concat_ranges(padded_bounds[:-1], np.diff(bounds))] = (
            self._spelling.checksums(words)
        )
        windows = arrays.binary_array(padded, padded_bounds * padded.itemsize).to_numpy(
            False
        )
        first_sizes, second_sizes = (
            np.fromiter(
                map(len, map(_build_compressor(content).compress, windows)), np.int64
            )
            for content in self.contents
        )
        return second_sizes - first_sizes, text_indices

    def _entries(self, prefixes: set[str]) -> tuple[bytes, bytes]:
        """Return a class's full entries for its own dictionary and masked entries for the other."""
        proper_prefixes = {
            entry[:length] for entry in prefixes for length in range(len(entry))
        }
        full, masked = [b"\1" * 8], [b"\1" * 8]
        for entry in sorted(prefixes - proper_prefixes):
            n_shared = next(n for n in range(len(entry)) if entry[: n + 1] in prefixes)
            full.append(self._spelling.of_beginning(entry) + b"\1" * 8)
            masked.append(
                self._spelling.of_beginning(entry[:n_shared]).ljust(
                    len(full[-1]), b"\1"
                )
            )
        return b"".join(full), b"".join(masked)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=2 * MIN_MATCH_LENGTH,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
