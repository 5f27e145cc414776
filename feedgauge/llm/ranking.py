"""Global sorting that gives equal keys the same rank, even when a key spans many partitions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.memory import releases_memory
from feedgauge.storage.workspace import Saver, stash


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by the keys and then by all other columns, so a hot key can span several partitions."""
    sort_cols = [*keys, *(name for name in df.columns if name not in keys)]
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def key_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row and each row whose keys differ from the previous row."""
    is_run_start = np.zeros(len(batch), bool)
    is_run_start[0] = True
    for key in keys:
        is_run_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_run_start


def rank_ties(df: DataFrame, keys: Sequence[str], save: Saver = stash) -> DataFrame:
    """Rank rows with duplicate keys and drop the rest. Keys must not contain nulls.

    The key columns are replaced by ``rank``, which preserves their sort order, and ``is_first``,
    which marks the first row of each rank when ordered by the remaining columns.
    """
    numbered = sort_by_keys(df, keys).withColumn("row", F.monotonically_increasing_id())
    numbered = numbered.withColumns({"rank": F.col("row"), "is_tied": F.lit(False)})
    runs = save(
        numbered.mapInArrow(
            lambda batches: _rank_runs(batches, keys), numbered.schema.toNullable()
        )
    )

    # Runs can cross partitions. Each partition emits two boundary rows, so this table is tiny.
    key_window = Window.partitionBy(*keys)
    spans_partitions = F.max("rank").over(key_window) > F.min("rank").over(key_window)
    boundaries = runs.where(F.col(keys[0]).isNotNull()).select(
        "rank",
        F.min("rank").over(key_window).alias("joint_rank"),
        (spans_partitions | F.col("is_tied")).alias("is_jointly_tied"),
    )
    return (
        runs.join(F.broadcast(boundaries.distinct()), "rank", "left")
        .where("is_tied OR is_jointly_tied")
        .withColumn("rank", F.coalesce("joint_rank", "rank"))
        .select(*df.drop(*keys).columns, "rank", F.expr("rank = row AS is_first"))
    )


@releases_memory
def _rank_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's tied rows and boundary rows, ranked by the first row of their run.

    Only the boundary rows (the partition's first and last) retain their keys.
    """
    last_row, n_processed = None, 0
    for batch in batches:
        rows = batch if last_row is None else pa.concat_batches([last_row, batch])
        is_run_start = key_start_mask(rows, keys)
        rank = np.maximum.accumulate(np.where(is_run_start, rows["rank"].to_numpy(), 0))
        is_tied = (rank != rows["row"].to_numpy()) | np.append(~is_run_start[1:], False)
        rows = _replace(rows, {"rank": rank, "is_tied": is_tied})

        rows, last_row = rows[:-1], rows[-1:]
        is_partition_start = n_processed + np.arange(len(rows)) == 0
        n_processed += len(rows)
        rows = _replace(
            rows, {key: pc.if_else(is_partition_start, rows[key], None) for key in keys}
        )
        yield rows.filter(is_tied[:-1] | is_partition_start)
    if last_row is not None:
        yield last_row


def _replace(batch: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
    arrays = [columns.get(name, batch[name]) for name in batch.schema.names]
    return pa.record_batch(arrays, schema=batch.schema)
