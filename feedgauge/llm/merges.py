"""Vectorised byte-pair encoding (BPE) merges for batches of words in flat numpy arrays."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from feedgauge.llm.arrays import lengths_to_offsets

_NO_MERGE = 2**31 - 1

# The vectorised path applies one merge per word per round, so it is quadratic on very long words.
_MAX_VECTORISED_LENGTH = 256


class MergeTable:
    """Maps pairs of symbols to ``(rank, merged symbol)``. Lower ranks merge first."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        # A missing pair has index -1, which selects the trailing sentinel entry.
        self._ranks, self._merged = np.array(
            [*merges.values(), (_NO_MERGE, 0)], np.int64
        ).T.copy()

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to concatenated non-empty words. Return the new symbols and lengths."""
        symbols = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > _MAX_VECTORISED_LENGTH
        for word_idx in np.flatnonzero(is_long):
            self._merge_by_heap(symbols[offsets[word_idx] : offsets[word_idx + 1]])
        indices = np.flatnonzero(np.repeat(~is_long, lengths))
        self._merge_in_rounds(symbols, indices, lengths[~is_long])
        remaining = np.flatnonzero(symbols >= 0)
        return symbols[remaining], np.diff(np.searchsorted(remaining, offsets))

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_in_rounds(
        self, symbols: np.ndarray, indices: np.ndarray, lengths: np.ndarray
    ):
        """Merge each word's leftmost lowest-rank pair per round, dropping words as they finish.

        ``indices`` locates the active symbols of unfinished words, and ``rules`` holds the merge
        table index for each symbol and its successor. A symbol merged into its left neighbour is
        set to -1.
        """
        rules = self._find(symbols[indices], symbols[np.roll(indices, -1)])
        rules[lengths_to_offsets(lengths)[1:] - 1] = -1
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            sort_keys = self._ranks.take(rules) << 32 | np.arange(len(rules))
            min_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            has_merge = min_keys >> 32 != _NO_MERGE
            merge_pos = min_keys[has_merge] & 0xFFFFFFFF

            symbols[indices[merge_pos]] = self._merged[rules[merge_pos]]
            symbols[indices[merge_pos + 1]] = -1
            rules[merge_pos] = -1
            left = merge_pos[merge_pos > offsets[:-1][has_merge]]
            rules[left - 1] = self._find(
                symbols[indices[left - 1]], symbols[indices[left]]
            )
            right = merge_pos[merge_pos + 2 < offsets[1:][has_merge]]
            rules[right] = self._find(
                symbols[indices[right]], symbols[indices[right + 2]]
            )

            is_active = np.repeat(has_merge, lengths)
            is_active[merge_pos + 1] = False
            active = np.flatnonzero(is_active)
            indices = indices.take(active)
            rules = rules.take(active)
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, word: np.ndarray) -> None:
        """Merge one long word in place in O(n log n), in the same order as ``_merge_in_rounds``."""
        symbols = [*word.tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            left, right = symbols[pos], symbols[next_pos[pos]]
            if (pair := left << 32 | right) in self._pairs:
                rule = self._pairs.get_loc(pair)
                heapq.heappush(heap, (int(self._ranks[rule]), pos, left, right, rule))

        for pos in range(len(word) - 1):
            push_candidate(pos)
        while heap:
            _, pos, left, right, rule = heapq.heappop(heap)
            if symbols[pos] == left and symbols[next_pos[pos]] == right:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rule]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(pos)
                if prev_pos[pos] >= 0:
                    push_candidate(prev_pos[pos])
        word[:] = symbols[:-1]
