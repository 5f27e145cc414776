"""Near-duplicate detection using 64-bit SimHash fingerprints.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An
inverted index on (byte position, byte value) counts the matching bytes of each pair, and the exact
distance is only computed for candidate pairs that reach that minimum.

A single index over the corpus would have just 2,048 posting lists, making the count quadratic.
The index is therefore sharded by byte masks, chosen so that every close pair shares a shard.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedgauge.llm.arrays import slice_by_size, concat_ranges
from feedgauge.llm.documents import document_key, text_or_empty
from feedgauge.llm.memory import releases_memory
from feedgauge.operators.graphs import find_connected_components
from feedgauge.operators.lookup import lookup_join
from feedgauge.storage.workspace import stash

_N_BYTES = 8
_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_PAIRS_PER_BATCH = 200_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Grouping is transitive. Texts with no words have fingerprint zero and are grouped as usual.
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = _fingerprint_docs(docs, shingle_length)
    grouped = stash(_group_fingerprints(fingerprints, max_distance))
    canonical_ids = _min_key_per_group(grouped, "group_id").selectExpr(
        "group_id", "key.doc_id AS component_id"
    )
    components = lookup_join(grouped.drop("key"), canonical_ids, ["group_id"]).drop(
        "group_id"
    )
    members = lookup_join(fingerprints, components, ["fingerprint"])
    return members.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the lowest id in each near-duplicate group, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated to a single row.
    """
    canonical_keys = _min_key_per_group(
        _group_fingerprints(_fingerprint_docs(docs, shingle_length), max_distance),
        "group_id",
    )
    # Duplicate rows are dropped before the shuffle. The join reuses it only with a non-nested key.
    return (
        docs.select(F.to_json(document_key()).alias("key"), F.struct("*").alias("doc"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY key ORDER BY md5(string(doc))) AS copy",
        )
        .where("copy = 1")
        .join(canonical_keys.select(F.to_json("key").alias("key")), "key")
        .select("doc.*")
    )


def fingerprint(text: Column, shingle_length: int = 3) -> Column:
    """Compute a text's SimHash from the XXH64 hashes of its word shingles, lowercasing only A-Z."""

    @F.arrow_udf("long")
    @releases_memory
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts)
        return pa.array(
            [_compute_simhash(text, shingle_length) for text in encoded], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 512
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values within ``max_distance``.

    Shards larger than ``block_size`` are split into blocks, and each pair of blocks is indexed
    together. Tasks emit spanning trees, which preserve the connected components without emitting
    every pair in a dense group.
    """
    if not 0 <= max_distance < _N_BYTES:
        raise ValueError("Close fingerprints must share a byte: max_distance is 0 to 7")
    masks = F.array(*(F.lit(mask).cast("long") for mask in shard_masks(max_distance)))
    entries = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).selectExpr("*", "fingerprint & mask AS shard")
    oversized_shards = (
        entries.groupBy("mask", "shard")
        .agg(F.expr(f"int(ceil(count(*) / {block_size})) AS n_blocks"))
        .where("n_blocks > 1")
    )
    block_pairs = (
        lookup_join(entries, oversized_shards, ["mask", "shard"], "left")
        .fillna({"n_blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), n_blocks) AS own",
            "explode(sequence(0, n_blocks - 1)) AS other",
        )
        .groupBy("mask", "shard", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where("size(members) > 1")
    )

    @releases_memory
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for chunk in slice_by_size(sizes**2, _PAIRS_PER_BATCH):
                values = batch["members"][chunk].flatten().to_numpy()
                masks = batch["mask"][chunk].to_numpy()
                roots = _find_component_roots(
                    len(values),
                    *_find_close_pairs(values, sizes[chunk], masks, max_distance),
                )
                is_linked = values[roots] != values
                yield pa.record_batch(
                    {"a": values[roots][is_linked], "b": values[is_linked]}
                )

    return block_pairs.select("mask", "members").mapInArrow(
        build_edges, "a long, b long"
    )


def shard_masks(max_distance: int) -> list[int]:
    """Return byte masks such that fingerprints within ``max_distance`` match under at least one.

    One half of the fingerprint must contain at most half of the differing bits. A distance of
    three therefore gives eight masks of three bytes each.
    """
    return [
        int.from_bytes(
            bytes(255 * (pos in positions) for pos in range(_N_BYTES)),
            "little",
            signed=True,
        )
        for half in (range(4), range(4, 8))
        for positions in combinations(half, 4 - max_distance // 2)
    ]


def _fingerprint_docs(docs: DataFrame, shingle_length: int) -> DataFrame:
    """Compute the ``key`` and ``fingerprint`` of each row."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_length).alias("fingerprint")
    return stash(docs.select(document_key().alias("key"), fingerprint_col))


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and its ``group_id``."""
    distinct = stash(_min_key_per_group(fingerprints, "fingerprint"))
    components = find_connected_components(link_fingerprints(distinct, max_distance))
    joined = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("group_id", F.coalesce("group_id", "fingerprint"))


def _min_key_per_group(df: DataFrame, group_col: str) -> DataFrame:
    """Return the minimum ``key`` of each group, ordering null ids last."""
    return df.groupBy(group_col).agg(
        F.expr("min_by(key, struct(key.doc_id IS NULL, key)) AS key")
    )


def _compute_simhash(text: bytes, shingle_length: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_length, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _find_close_pairs(
    values: np.ndarray, sizes: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of fingerprint pairs within ``max_distance`` in each group.

    ``values`` holds consecutive groups, described by their ``sizes`` and shard ``masks``.
    """
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    as_bytes = values.view(np.uint8).reshape(-1, _N_BYTES)
    is_shard_byte = masks[group_ids].view(np.uint8).reshape(-1, _N_BYTES) > 0

    # All members of a shard match on the shard key bytes, so those need no posting lists.
    rows, positions = np.nonzero(~is_shard_byte)
    posting_keys = (group_ids[rows] * _N_BYTES + positions) * 256 + as_bytes[
        rows, positions
    ]
    order = np.argsort(posting_keys, kind="stable")
    rows = rows[order]
    posting_keys = posting_keys[order]
    list_starts = np.searchsorted(posting_keys, posting_keys)
    n_preceding = np.arange(len(rows)) - list_starts
    pair_keys = rows[concat_ranges(list_starts, n_preceding)] * len(values) + np.repeat(
        rows, n_preceding
    )

    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    a, b = np.divmod(pairs, len(values))
    is_candidate = (
        match_counts + is_shard_byte.sum(axis=1)[a] >= _N_BYTES - max_distance
    )
    a, b = a[is_candidate], b[is_candidate]
    is_close = np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= max_distance
    return a[is_close], b[is_close]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
