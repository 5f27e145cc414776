"""Exact substring deduplication using a sparse suffix array built by distributed prefix doubling.

A byte is removed if it falls in a *window* of ``min_length`` bytes that also occurs earlier in the
corpus. Windows are compared by rank: Spark sorts suffixes by their leading bytes, then repeatedly
by the pair of their own rank and the rank at an increasing offset. A suffix is dropped as soon as
its rank is unique, and iteration stops when none remain or the ranks cover a window.

One row per byte would shuffle hundreds of times the corpus size. Three optimisations avoid that
without changing the result:

- Segments with a unique anchor (see ``anchors``) contain no duplicate window and are never sorted.
  Windows with a unique hash at either end of a segment are also skipped.
- Identical segments are deduplicated, and only the earliest is sorted.
- Prefix doubling only uses suffixes a multiple of ``stride`` bytes from their anchor. These have
  the same offsets in equal windows, and the few remaining bytes at each end of a window are added
  to its key in the final sort.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.anchors import find_candidate_segments
from feedgauge.llm.documents import text_or_empty
from feedgauge.llm.memory import releases_memory
from feedgauge.llm.ranking import rank_ties
from feedgauge.llm.segments import BLOCK_BYTES
from feedgauge.llm.spans import merge_spans
from feedgauge.storage.workspace import Saver, scratch, stash

_DOCUMENT_KEY = ["doc_id", "version"]
_BLOCK_KEY = [*_DOCUMENT_KEY, "block"]


def find_repeats(
    docs: DataFrame, min_length: int = 100, stride: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    Spans are half-open ``(start, end)`` ranges of UTF-8 bytes. Occurrences are ordered by id, then
    by start offset; windows may overlap but never cross documents. Rows with the same id and text
    count as one document, and different texts with the same id are ordered by hash. Rows with a
    null id cannot be ordered and are left unchanged.

    ``stride`` defaults to a fifth of ``min_length``. It affects performance, not the result.
    """
    return _with_spans(docs.select("doc_id", "text"), min_length, stride).select(
        "doc.doc_id",
        F.octet_length(_doc_bytes()).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(_doc_bytes(), F.col("spans"), whole_characters=False).alias(
            "kept"
        ),
    )


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    Partially covered characters are removed entirely to keep the UTF-8 valid. Null texts stay null.
    """
    deduplicated = _remove_spans(
        F.col("doc.text").cast("binary"), F.col("spans"), whole_characters=True
    )
    return (
        _with_spans(docs, min_length, None)
        .select(
            F.col("doc").withField("text", deduplicated.cast("string")).alias("doc")
        )
        .select("doc.*")
    )


def _with_spans(docs: DataFrame, min_length: int, stride: int | None) -> DataFrame:
    """Return each row as a ``doc`` struct alongside its duplicate ``spans``."""
    stride = stride or max(1, min_length // 5)
    if not 1 <= 2 * stride - 1 <= min_length <= BLOCK_BYTES:
        raise ValueError(
            f"min_length must lie between 2 * stride - 1 and {BLOCK_BYTES}"
        )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.hash(text_or_empty()).alias("version"),
        F.struct("*").alias("doc"),
    )
    with scratch(docs.sparkSession) as save:
        segments = _number_candidate_segments(
            _split_into_blocks(keyed_docs, min_length), min_length, save
        )
        duplicate_segments = segments.where("bytes IS NULL").select(
            *_DOCUMENT_KEY, "start", "length"
        )
        duplicate_windows = _find_duplicate_windows(
            segments.where("bytes IS NOT NULL"), min_length, stride, save
        )
        spans = stash(merge_spans(duplicate_segments.unionByName(duplicate_windows)))
    return keyed_docs.join(spans, _DOCUMENT_KEY, "left").selectExpr(
        "doc", "coalesce(spans, array()) AS spans"
    )


def _doc_bytes() -> Column:
    return F.expr("binary(coalesce(doc.text, ''))")


def _split_into_blocks(keyed_docs: DataFrame, window_size: int) -> DataFrame:
    """Split texts into size-limited blocks that overlap so each window is in exactly one block."""
    return (
        keyed_docs.select(*_DOCUMENT_KEY, _doc_bytes().alias("bytes"))
        .where(f"doc_id IS NOT NULL AND length(bytes) >= {window_size}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(bytes) - {window_size}, {BLOCK_BYTES})) AS block",
        )
        .selectExpr(
            *_BLOCK_KEY,
            f"substring(bytes, block + 1, {BLOCK_BYTES + window_size - 1}) AS bytes",
        )
    )


def _number_candidate_segments(
    blocks: DataFrame, window_size: int, save: Saver
) -> DataFrame:
    """Assign ids to segments that may contain repeats. Duplicate segments have null ``bytes``."""
    with scratch(blocks.sparkSession) as save_temp:
        segments = find_candidate_segments(blocks, window_size, save_temp)
        return save(segments.withColumn("segment", F.monotonically_increasing_id()))


def _find_duplicate_windows(
    segments: DataFrame, window_size: int, stride: int, save: Saver
) -> DataFrame:
    """Return the ``start`` and ``length`` of each window that duplicates an earlier one."""
    core_length = (window_size - stride + 1) // stride * stride
    suffixes = segments.selectExpr(
        "segment",
        "bytes",
        f"explode(sequence(lead % {stride}, length - {stride}, {stride})) AS at",
    ).selectExpr("segment", "at", f"substring(bytes, at + 1, {stride}) AS prefix")

    tied_suffixes = rank_ties(suffixes, ["prefix"], save)
    prefix_length = stride
    while prefix_length < core_length and not tied_suffixes.isEmpty():
        offset = min(prefix_length, core_length - prefix_length)
        tied_suffixes = rank_ties(
            _rank_pairs(tied_suffixes, offset), ["own_rank", "further_rank"], save
        )
        prefix_length += offset

    shifts = (
        f"sequence(greatest(at + {window_size} - length, 0), least(at, {stride - 1}))"
    )
    windows = (
        segments.join(tied_suffixes, "segment")
        .where(f"at + {window_size} - length < {stride}")
        .selectExpr("*", f"explode({shifts}) AS shift")
        .selectExpr(
            *("doc_id", "version", "start + at - shift AS start", "rank AS core_rank"),
            "substring(bytes, at - shift + 1, shift) AS head",
            f"substring(bytes, at + {core_length + 1}, {window_size - core_length} - shift) AS tail",
        )
    )
    return (
        rank_ties(windows, ["core_rank", "head", "tail"], save)
        .where("NOT is_first")
        .selectExpr(*_DOCUMENT_KEY, "start", f"{window_size} AS length")
    )


def _rank_pairs(tied_suffixes: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix's rank with the rank of the suffix ``offset`` bytes ahead.

    If the later suffix was unique, the current one is unique too and is dropped.
    """
    lookahead_window = (
        Window.partitionBy("segment").orderBy("at").rangeBetween(offset, offset)
    )
    return tied_suffixes.select(
        "segment",
        "at",
        F.col("rank").alias("own_rank"),
        F.max("rank").over(lookahead_window).alias("further_rank"),
    ).where("further_rank IS NOT NULL")


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_from_text(text: bytes | None, spans: list[dict]) -> bytes | None:
        if not spans:
            return text
        starts = [0, *(s["end"] for s in spans)]
        ends = [*(s["start"] for s in spans), len(text)]
        pieces = (text[start:end] for start, end in zip(starts, ends, strict=True))
        if whole_characters:
            pieces = (piece.decode(errors="ignore").encode() for piece in pieces)
        return b"".join(pieces)

    @F.arrow_udf("binary")
    @releases_memory
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans, strict=True)
        return pa.array(
            (
                remove_from_text(text.as_py(), row_spans.as_py())
                for text, row_spans in rows
            ),
            pa.binary(),
        )

    return remove_spans_udf(data, spans)
