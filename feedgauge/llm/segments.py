"""Fixed-size text segment records, batched by bucket for shuffling.

A corpus has one segment for every few dozen bytes, too many to sort as individual rows. Instead,
each *shuffle row* packs many segments for the same bucket, and one task processes each bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from feedgauge.llm import arrays

# ``start`` is the offset in the document, and ``lead`` is the anchor's offset in the segment.
RECORD_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("lead", "<u2"),
        ("is_copy", "?"),
        ("is_crowded", "?"),
        ("anchor", "<u8"),
    ]
)
SHUFFLE_SCHEMA = "bucket int, records binary, bytes binary"
BLOCK_BYTES = 1 << 16

_POSITION_FIELDS = ("doc_id", "version", "start")
_HOT_ANCHOR_THRESHOLD = 64


def argsort_unique_positions(records: np.ndarray) -> np.ndarray:
    """Return the indices that sort records by corpus position, omitting duplicate records."""
    columns = [records[name] for name in (*_POSITION_FIELDS, "is_copy")]
    order = np.lexsort(columns[::-1])
    return order[
        arrays.run_start_mask(
            *(column[order] for column in [*columns, records["length"]])
        )
    ]


def deduplicate_segments(
    records: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the earliest segment per text, the distinct texts, and the merged duplicate spans.

    If any segment of an anchor has ``is_crowded`` set, all its retained segments inherit the flag.
    """
    order = argsort_unique_positions(records)
    encoded = texts.dictionary_encode()
    _, first_indices = np.unique(encoded.indices.to_numpy()[order], return_index=True)
    originals = records.take(order[first_indices])
    if records["is_crowded"].any():
        hot_anchors = np.unique(records["anchor"][records["is_crowded"]])
        originals["is_crowded"] = np.isin(originals["anchor"], hot_anchors)
    return (
        originals,
        encoded.dictionary,
        merge_overlapping_segments(records.take(np.delete(order, first_indices))),
    )


def merge_overlapping_segments(records: np.ndarray) -> np.ndarray:
    """Merge sorted segments that overlap or are adjacent, and set ``is_copy`` on every result."""
    ends = records["start"] + records["length"]
    is_run_start = arrays.run_start_mask(records["doc_id"], records["version"])
    doc_offsets = np.cumsum(is_run_start, dtype=np.int64) << 32
    is_run_start[1:] |= (doc_offsets + records["start"])[1:] > np.maximum.accumulate(
        doc_offsets + ends
    )[:-1]
    run_starts = np.flatnonzero(is_run_start)
    merged = records.take(run_starts)
    merged["length"] = np.maximum.reduceat(ends, run_starts) - merged["start"]
    merged["is_copy"] = True
    return merged


def bucket_by_document(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Build shuffle rows that hash-partition segments by document."""
    return _build_shuffle_batch(
        records, _hash_keys(records["doc_id"] + records["version"]) % n_buckets, None
    )


def bucket_by_block(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Build shuffle rows that hash-partition segments by document block."""
    return _build_shuffle_batch(records, _hash_blocks(records) % n_buckets, None)


def bucket_by_anchor(
    records: np.ndarray, n_buckets: int, texts: pa.Array | None = None
) -> pa.RecordBatch:
    """Build shuffle rows that hash-partition segments by anchor.

    An anchor that is hot in this batch would skew its bucket. Its segments are flagged
    ``is_crowded``, which exempts them from pruning, and are partitioned by block instead. One
    segment still goes to the anchor's bucket to signal that the anchor is hot.
    """
    buckets = _hash_blocks(records)
    order = np.flatnonzero(~records["is_copy"])
    order = order[np.argsort(records["anchor"][order])]
    anchors = records["anchor"][order]
    is_run_start = arrays.run_start_mask(anchors)
    counts = np.diff(np.flatnonzero(is_run_start), append=len(order))
    is_hot = np.repeat(counts > _HOT_ANCHOR_THRESHOLD, counts)
    records = records.copy()
    records["is_crowded"][order] = is_hot
    use_anchor_bucket = is_run_start | ~is_hot
    buckets[order[use_anchor_bucket]] = anchors[use_anchor_bucket] >> 32
    return _build_shuffle_batch(records, buckets % n_buckets, texts)


def _hash_blocks(records: np.ndarray) -> np.ndarray:
    return _hash_keys(
        records["doc_id"] + records["version"] + records["start"] // BLOCK_BYTES
    )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32


def _build_shuffle_batch(
    records: np.ndarray, buckets: np.ndarray, texts: pa.Array | None
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(arrays.run_start_mask(buckets[order]))
    bucket_offsets = np.append(bucket_starts, len(order))
    if texts is None:
        payloads = pa.nulls(len(bucket_starts), pa.binary())
    else:
        data, offsets = arrays.flatten_bytes(texts.take(order))
        payloads = arrays.binary_array(data, offsets[bucket_offsets])
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].astype(np.int32),
            "records": serialise_records(records.take(order), bucket_offsets),
            "bytes": payloads,
        }
    )


def serialise_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise the records between each pair of consecutive offsets into one binary value."""
    return arrays.binary_array(records.view(np.uint8), offsets * RECORD_DTYPE.itemsize)


def deserialise_records(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the records and offsets encoded by ``serialise_records``."""
    data, offsets = arrays.flatten_bytes(values)
    return data.view(RECORD_DTYPE), offsets // RECORD_DTYPE.itemsize


def read_bucket_records(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Deserialise all of a bucket's shuffle rows into one record array."""
    values = pa.chunked_array([batch["records"] for batch in batches], pa.binary())
    return deserialise_records(values.combine_chunks())[0]


def text_lengths(records: np.ndarray) -> np.ndarray:
    """Return each record's text payload size in bytes. Known duplicates need no payload."""
    return np.where(records["is_copy"], 0, records["length"])


def rebatch_records(
    chunks: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate chunks into batches of at least ``min_size`` records. The last may be smaller."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.uint8))
        n_buffered += len(chunk)
        if n_buffered >= min_size:
            yield np.concatenate(buffer).view(RECORD_DTYPE)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer).view(RECORD_DTYPE)
