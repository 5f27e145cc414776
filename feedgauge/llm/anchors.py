"""Split texts into overlapping segments so that identical strings get identical anchors.

A *window* is a fixed-length byte string. Its *anchor* is its minimizer: the substring of one third
its length with the smallest hash. Identical windows have the same anchor at the same offset.
A *segment* is a run of consecutive windows that share an anchor. If an anchor is unique in the
corpus, none of its segment's windows is duplicated; hash collisions only cause false positives.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm import arrays, segments
from feedgauge.llm.memory import releases_memory
from feedgauge.llm.segments import BLOCK_BYTES, SHUFFLE_SCHEMA, RECORD_DTYPE
from feedgauge.operators.frames import get_shuffle_partitions
from feedgauge.storage.workspace import Saver

Batches = Iterator[pa.RecordBatch]

_BLOCK_KEY = ["doc_id", "version", "block"]
# Every position in a batch this size, plus one block and its overlap, fits in _POSITION_BITS.
_BATCH_BYTES = 1 << 17
_POSITION_BITS = 18
_HASH_BASE = 0x9E3779B97F4A7C15
_TEXT_BYTES_PER_BUCKET = 1 << 24
_SHUFFLE_BATCH_BYTES = 1 << 23


def find_candidate_segments(
    blocks_df: DataFrame, window: int, save: Saver
) -> DataFrame:
    """Find segments of ``(doc_id, version, block, bytes)`` that may contain a duplicate window.

    Each output row has ``doc_id``, ``version``, ``start`` (the offset in the document),
    ``length``, ``bytes`` and ``lead`` (the anchor's offset in the segment). ``bytes`` is null for
    duplicates of earlier segments.

    Segments are shuffled by anchor twice: first all segments without their bytes, then only
    those with a shared anchor, with their bytes.
    """
    n_bytes = blocks_df.selectExpr("coalesce(sum(length(bytes)), 1)").first()[0]
    n_buckets = max(
        math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET),
        min(math.ceil(n_bytes / BLOCK_BYTES), get_shuffle_partitions(blocks_df)),
    )
    candidates_df = save(
        blocks_df.mapInArrow(partial(_emit_segments, window, n_buckets), SHUFFLE_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(partial(_filter_shared_anchors, n_buckets), SHUFFLE_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            _group_segments_by_block,
            "doc_id long, version int, block int, records binary",
        )
    )
    return (
        blocks_df.join(candidates_df, _BLOCK_KEY)
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("block")),
        )
        .where("copy = 1")
        .select("block", "bytes", "records")
        .mapInArrow(partial(_attach_segment_bytes, n_buckets), SHUFFLE_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            partial(_emit_duplicates_and_candidates, window),
            "doc_id long, version int, start int, length int, lead int, bytes binary",
        )
    )


class _RollingHash:
    """Polynomial rolling hash of fixed-length substrings, computed from prefix sums."""

    def __init__(self, length: int):
        self.length = length
        self._powers = self._inverses = np.empty(0, np.uint64)

    def at(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        if len(data) > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(2 * len(data), base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
        sums = np.cumulative_sum(data * self._powers[: len(data)], include_initial=True)
        return (sums[positions + self.length] - sums[positions]) * self._inverses[
            positions
        ]


@releases_memory
def _emit_segments(window: int, n_buckets: int, batches: Batches) -> Batches:
    """Yield all segment records, without their bytes, bucketed by anchor."""
    powers = np.cumprod(np.full(max(1, window // 3), _HASH_BASE, np.uint64))
    record_chunks = (
        records
        for batch in batches
        for chunk in arrays.slice_by_bytes(batch["bytes"], _BATCH_BYTES)
        for records in _build_segment_records(batch[chunk], window, powers)
    )
    for records in segments.rebatch_records(
        record_chunks, _SHUFFLE_BATCH_BYTES // RECORD_DTYPE.itemsize
    ):
        yield segments.bucket_by_anchor(records, n_buckets)


def _build_segment_records(
    blocks: pa.RecordBatch, window: int, powers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a batch's segment records, merging local duplicates (e.g. in periodic text) early."""
    data, offsets = arrays.flatten_bytes(blocks["bytes"])
    block_indices, starts, lengths, anchor_starts = _compute_segments(
        data, offsets, window, len(powers)
    )
    doc_ids, versions, block_starts = (blocks[name].to_numpy() for name in _BLOCK_KEY)
    for chunk in arrays.slice_by_size(lengths, _SHUFFLE_BATCH_BYTES):
        chunk_blocks = block_indices[chunk]
        records = np.zeros(len(chunk_blocks), RECORD_DTYPE)
        records["doc_id"], records["version"] = (
            doc_ids[chunk_blocks],
            versions[chunk_blocks],
        )
        records["start"] = (
            starts[chunk] - offsets[chunk_blocks] + block_starts[chunk_blocks]
        )
        records["length"], records["lead"] = (
            lengths[chunk],
            anchor_starts[chunk] - starts[chunk],
        )
        records["anchor"] = (
            sliding_window_view(data, len(powers))[anchor_starts[chunk]] @ powers
        )
        is_shared = arrays.is_repeated(records["anchor"])
        yield records.compress(~is_shared)
        if is_shared.any():
            texts = arrays.substrings(
                data, starts[chunk][is_shared], lengths[chunk][is_shared]
            )
            originals, _, duplicates = segments.deduplicate_segments(
                records.compress(is_shared), texts
            )
            yield from (originals, duplicates)


def _compute_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's block index, start, length and anchor position.

    Every block must be at least one window long.
    """
    hashes = data.astype(np.uint32)
    base = _HASH_BASE % 2**32
    for step in _doubling_steps(anchor_length):
        hashes = hashes[:-step] * np.uint32(pow(base, step, 2**32)) + hashes[step:]
    hashes *= np.uint32(base)
    hashes &= np.uint32(2**32 - 2**_POSITION_BITS)
    hashes |= np.arange(len(hashes), dtype=np.uint32)
    for step in _doubling_steps(window - anchor_length + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])

    is_start = arrays.run_start_mask(hashes)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    block_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(hashes)) + window - 1, offsets[block_indices + 1]
    )
    is_valid = ends - starts >= window
    starts = starts[is_valid]
    ends = ends[is_valid]
    block_indices = block_indices[is_valid]
    return (
        block_indices,
        starts,
        ends - starts,
        hashes[starts] & (1 << _POSITION_BITS) - 1,
    )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield offsets for combining neighbours until each value spans ``length`` positions."""
    span = 1
    while span < length:
        yield (step := min(span, length - span))
        span += step


@releases_memory
def _filter_shared_anchors(n_buckets: int, batches: Batches) -> Batches:
    """Drop segments with a unique anchor and re-bucket the rest by block."""
    records = segments.read_bucket_records(batches)
    is_candidate = records["is_copy"] | records["is_crowded"]
    is_original = ~records["is_copy"]
    is_candidate[is_original] |= arrays.is_repeated(records["anchor"][is_original])
    if is_candidate.any():
        records = records.compress(is_candidate)
        records["is_crowded"] = False
        yield segments.bucket_by_block(records, n_buckets)


@releases_memory
def _group_segments_by_block(batches: Batches) -> Batches:
    """Group candidate segments into one row per block."""
    records = segments.read_bucket_records(batches)
    if len(records):
        records = records.take(segments.argsort_unique_positions(records))
        keys = (
            records["doc_id"],
            records["version"],
            records["start"] // BLOCK_BYTES * BLOCK_BYTES,
        )
        group_starts = np.flatnonzero(arrays.run_start_mask(*keys))
        packed = segments.serialise_records(
            records, np.append(group_starts, len(records))
        )
        yield pa.record_batch(
            [*(key[group_starts] for key in keys), packed], [*_BLOCK_KEY, "records"]
        )


@releases_memory
def _attach_segment_bytes(n_buckets: int, batches: Batches) -> Batches:
    """Attach bytes to the candidate segments and bucket them by anchor."""
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        candidates, record_offsets = segments.deserialise_records(batch["records"])
        shifts = np.repeat(
            offsets[:-1] - batch["block"].to_numpy(), np.diff(record_offsets)
        )
        for chunk in arrays.slice_by_size(
            segments.text_lengths(candidates), _SHUFFLE_BATCH_BYTES
        ):
            is_original = ~candidates["is_copy"][chunk]
            records = candidates[chunk].compress(is_original)
            known_duplicates = candidates[chunk].compress(~is_original)
            starts = records["start"] + shifts[chunk][is_original]
            texts = arrays.substrings(data, starts, records["length"])
            records, texts, new_duplicates = segments.deduplicate_segments(
                records, texts
            )
            records = np.concatenate([records, new_duplicates, known_duplicates])
            yield segments.bucket_by_anchor(
                records, n_buckets, _pad_array(texts, len(records), b"")
            )


@releases_memory
def _emit_duplicates_and_candidates(window: int, batches: Batches) -> Batches:
    """Yield rows for a bucket's duplicates and the distinct segments that still share an anchor."""
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    records = segments.read_bucket_records(buffered_batches)
    texts = arrays.binary_array(
        np.concatenate(
            [arrays.flatten_bytes(batch["bytes"])[0] for batch in buffered_batches]
        ),
        arrays.lengths_to_offsets(segments.text_lengths(records)),
    )
    buffered_batches.clear()
    is_original = ~records["is_copy"]
    known_duplicates = records.compress(~is_original)
    texts = texts.filter(is_original)
    records, texts, full_duplicates = segments.deduplicate_segments(
        records.compress(is_original), texts
    )
    records, texts = _trim_segments(*_find_anchor_collisions(records, texts), window)
    records, texts, trimmed_duplicates = segments.deduplicate_segments(records, texts)
    records, texts = _find_anchor_collisions(records, texts)

    records = np.concatenate(
        [records, known_duplicates, full_duplicates, trimmed_duplicates]
    )
    columns = {name: records[name] for name in ("doc_id", "version", "start", "length")}
    anchor_offsets = records["lead"].astype(np.int32)
    texts = _pad_array(texts, len(records), None)
    yield pa.record_batch(columns | {"lead": anchor_offsets, "bytes": texts})


def _pad_array(texts: pa.Array, length: int, fill_value: bytes | None) -> pa.Array:
    return pa.concat_arrays(
        [texts, pa.repeat(pa.scalar(fill_value, texts.type), length - len(texts))]
    )


def _find_anchor_collisions(
    records: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return segments that share an anchor or are flagged ``is_crowded``, sorted by anchor."""
    indices = np.flatnonzero(
        records["is_crowded"] | arrays.is_repeated(records["anchor"])
    )
    indices = indices[np.argsort(records["anchor"][indices])]
    return records.take(indices), texts.take(indices)


def _trim_segments(
    records: np.ndarray, texts: pa.Array, window: int
) -> tuple[np.ndarray, pa.Array]:
    """Trim each segment to the range from its first to its last window with a shared hash.

    The input must be sorted by anchor.
    """
    data, offsets = arrays.flatten_bytes(texts)
    n_windows = records["length"] - window + 1
    first = np.zeros_like(n_windows)
    last = np.where(records["is_crowded"], n_windows - 1, -1)
    group_offsets = np.append(
        np.flatnonzero(arrays.run_start_mask(records["anchor"])), len(records)
    )
    rolling_hash = _RollingHash(window)
    for chunk in arrays.slice_by_size(np.diff(offsets[group_offsets]), _BATCH_BYTES):
        low = group_offsets[chunk.start]
        high = group_offsets[chunk.stop]
        rows = low + np.flatnonzero(~records["is_crowded"][low:high])
        positions = arrays.concat_ranges(offsets[rows], n_windows[rows])
        hashes = rolling_hash.at(
            data[offsets[low] : offsets[high]], positions - offsets[low]
        )
        is_shared = arrays.is_repeated(hashes)
        segment_indices = np.repeat(rows, n_windows[rows])[is_shared]
        window_offsets = positions[is_shared] - offsets[segment_indices]
        run_starts = np.flatnonzero(arrays.run_start_mask(segment_indices))
        first[segment_indices[run_starts]] = window_offsets[run_starts]
        last[segment_indices[run_starts]] = np.maximum.reduceat(
            window_offsets, run_starts
        )

    candidate_rows = np.flatnonzero(last >= 0)
    records = records.take(candidate_rows)
    first = first[candidate_rows]
    last = last[candidate_rows]
    records["start"] += first
    records["lead"] = records["lead"] - first
    records["length"] = last - first + window
    return records, arrays.substrings(
        data, offsets[candidate_rows] + first, records["length"]
    )
