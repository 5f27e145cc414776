"""Merge the many short ranges found in each document into maximal spans."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedgauge.llm import arrays, segments
from feedgauge.llm.memory import releases_memory
from feedgauge.operators.frames import ROWS_PER_TASK, estimate_num_partitions

_RANGE_COLUMNS = ("doc_id", "version", "start", "length")


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a ``spans`` array for each document."""
    n_buckets = estimate_num_partitions(ranges)
    return (
        ranges.select(*_RANGE_COLUMNS)
        .mapInArrow(partial(_bucket_by_document, n_buckets), segments.SHUFFLE_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            _merge_bucket_spans,
            "doc_id long, version int, spans array<struct<start: int, end: int>>",
        )
    )


@releases_memory
def _bucket_by_document(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in segments.rebatch_records(
        map(_batch_to_records, batches), ROWS_PER_TASK
    ):
        yield segments.bucket_by_document(records, n_buckets)


def _batch_to_records(batch: pa.RecordBatch) -> np.ndarray:
    records = np.zeros(len(batch), segments.RECORD_DTYPE)
    for name in _RANGE_COLUMNS:
        records[name] = batch[name].to_numpy()
    return records


@releases_memory
def _merge_bucket_spans(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = segments.read_bucket_records(parcels)
    if len(records):
        records = segments.merge_overlapping_segments(
            records.take(segments.argsort_unique_positions(records))
        )
        doc_starts = np.flatnonzero(
            arrays.run_start_mask(records["doc_id"], records["version"])
        )
        bounds = [records["start"], records["start"] + records["length"]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        keys = {name: records[name][doc_starts] for name in ("doc_id", "version")}
        offsets = np.append(doc_starts, len(records))
        yield pa.record_batch(keys | {"spans": arrays.list_array(spans, offsets)})
