"""Helpers for tasks that work on Arrow batches as flat numpy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    equals_previous = ~run_start_mask(values[order])
    mask = np.empty(len(values), bool)
    mask[order] = equals_previous | np.roll(equals_previous, -1)
    return mask


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that each total under ``target_size``, excluding the last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Return slices of about ``n_bytes`` of text, to limit the size of intermediate arrays."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), n_bytes)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract possibly overlapping substrings of a flat byte buffer into a binary array."""
    if not len(starts):
        return pa.array([], pa.binary())
    min_start, width = starts.min(), lengths.max()
    padded = np.concatenate(
        [data[min_start : starts.max() + width], np.zeros(width, np.uint8)]
    )
    windows = sliding_window_view(padded, width)[starts - min_start]
    in_bounds = np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    return binary_array(windows[in_bounds], lengths_to_offsets(lengths))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
