"""Vectorized tokenization and word-shape feature extraction for a batch of text.

A token is a run of letters, a run of digits, or any other non-whitespace character. Its shape
encodes its case, its length or punctuation character, and whether it directly follows the
previous token.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from feedgauge.llm import arrays

_SPACE, _MARK, _DIGIT, _LOWER, _UPPER = range(5)
_CONTEXT_RADIUS = 3
_MIN_COUNT = 4

# Feature templates: the relative token offsets at which each attribute is read.
_TEMPLATES = {
    "shape": (-1, 0, 1),
    "three_shapes": (-2, -1, 0, 1, 2),
    "word_makeup": (0,),
    "affixes": (-3, -2, -1, 0, 1, 2),
}


class Tokens(NamedTuple):
    """Token offsets in code points, and attributes stored at ``slots``, zero-padded between lines."""

    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    slots: np.ndarray
    attributes: dict[str, np.ndarray]


class Tokeniser:
    def __init__(self):
        self._classes = np.array(
            [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
            np.uint8,
        )

    def __call__(self, text: str) -> Tokens:
        code_points = arrays.code_points(text)
        classes = self._classes.take(code_points, mode="clip")
        char_types = np.minimum(classes, _LOWER)
        boundaries = np.flatnonzero(
            arrays.run_start_mask(char_types) | (char_types == _MARK)
        )
        non_space = np.flatnonzero(char_types[boundaries])
        starts = boundaries[non_space]
        ends = np.append(boundaries, len(code_points))[non_space + 1]
        line_breaks = np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
        line_lengths = np.diff(np.unique([0, *line_breaks, len(starts)]))

        token_types = char_types[starts]
        first_chars = code_points[starts]
        lengths = np.minimum(ends - starts, 24)
        is_adjacent = starts == np.append(-1, ends[:-1])
        case = (classes[starts] - _LOWER) * 2 + classes[ends - 1] - _LOWER
        shape = np.select(
            [token_types == _LOWER, token_types == _DIGIT],
            [128 + 4 * case + np.minimum(lengths, 3), 160 + lengths],
            np.clip(first_chars, 1, 127),
        )
        shape = 2 * shape + is_adjacent

        # Encode the character classes, punctuation and token count of each token's enclosing word.
        word_starts = np.flatnonzero(~is_adjacent)
        n_tokens = np.diff(word_starts, append=len(starts))
        flags = np.int64(16) << np.where(
            token_types == _MARK, 5 + first_chars % 48, token_types
        )
        composition = np.repeat(
            np.bitwise_or.reduceat(flags, word_starts) | np.minimum(n_tokens, 9),
            n_tokens,
        )

        # Pack each alphabetic token's length and first three and last two letters, ignoring case.
        affixes = lengths.copy()
        for pos in (
            starts,
            starts + 1,
            starts + 2,
            np.maximum(ends - 2, starts),
            ends - 1,
        ):
            affixes = (
                affixes << 11 | code_points[np.minimum(pos, ends - 1)] & 0x7FF | 0x20
            )
        affixes = np.where(token_types == _LOWER, affixes, shape)

        slots = arrays.concat_ranges(
            arrays.lengths_to_offsets(line_lengths + _CONTEXT_RADIUS)[:-1]
            + _CONTEXT_RADIUS,
            line_lengths,
        )
        padded = np.zeros(
            (3, len(starts) + _CONTEXT_RADIUS * (len(line_lengths) + 1)), np.int64
        )
        for row, values in zip(padded, (shape, composition, affixes), strict=True):
            row[slots] = values
        shape, composition, affixes = padded
        shape_trigrams = np.roll(shape, 1) << 20 | shape << 10 | np.roll(shape, -1)
        attributes = dict(
            zip(_TEMPLATES, (shape, shape_trigrams, composition, affixes), strict=True)
        )
        return Tokens(starts, ends, line_lengths, slots, attributes)


class FeatureIndexer:
    """Indexes attribute values that are frequent in training. Others share an "unknown" index."""

    def __init__(self, training_tokens: Tokens):
        self._known = {}
        for name, values in training_tokens.attributes.items():
            distinct, counts = np.unique(values, return_counts=True)
            self._known[name] = pd.Index(distinct[counts >= _MIN_COUNT])
        self.size = sum(
            (len(self._known[name]) + 1) * len(_TEMPLATES[name]) for name in _TEMPLATES
        )

    def of(self, tokens: Tokens) -> np.ndarray:
        """Return one row of feature indices for each attribute and context offset."""
        rows, base_index = [], 0
        for name, offsets in _TEMPLATES.items():
            indices = (
                self._known[name].get_indexer(tokens.attributes[name]).astype(np.int32)
                + 1
            )
            for offset in offsets:
                rows.append(np.roll(indices, -offset).take(tokens.slots) + base_index)
                base_index += len(self._known[name]) + 1
        return np.array(rows)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _SPACE
    return _DIGIT if "0" <= character <= "9" else _MARK
