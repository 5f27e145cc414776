"""Exact top-k inner-product search using MaxScore over a sharded integer index.

Each dimension is a term whose posting list holds every vector's value in that dimension. Once a
query has k results, terms whose combined upper bounds fall below the top-k threshold are
non-essential. Only essential posting lists are traversed; non-essential lists are probed only for
candidates that can still reach the threshold.
"""

import math
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scan each shard in growing chunks to establish a pruning threshold before most of it is read.
_INITIAL_CHUNK_SIZE = 512
_CHUNK_GROWTH_FACTOR = 8


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``(vec_id, embedding)`` to ``(vec_id, vector)`` using ``floor(scale * x)``.

    Rows are dropped if the id, the vector or a component is null, if a component is not finite,
    or if the scaled norm reaches 3e9, beyond which scores can overflow 64 bits.
    """
    return (
        embeddings.selectExpr(
            "vec_id", f"transform(embedding, x -> double(x) * {scale}) AS scaled"
        )
        .where(
            "vec_id IS NOT NULL AND aggregate(scaled, 0D, (sum, x) -> sum + x * x) < 9e18"
        )
        .selectExpr(
            "bigint(vec_id) AS vec_id", "transform(scaled, x -> floor(x)) AS vector"
        )
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_size: int = 16_384,
    block_size: int = 4_096,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id, rank, vec_id, score``.

    Both inputs must come from ``quantise``. Self-matches are excluded, ties go to the smaller id,
    duplicate ids count once with their highest score, and shorter vectors are zero-padded. Each
    task holds one shard of about ``shard_size`` vectors and one block of about ``block_size``
    queries, so neither side is broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = max(1, math.ceil(vectors.count() / shard_size))
    n_blocks = max(1, math.ceil(queries.count() / block_size))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replicated = (
            df.select("vec_id", "vector")
            .distinct()
            .selectExpr(
                "vec_id AS id",
                "vector AS components",
                f"int(pmod(xxhash64(vec_id), {n_buckets})) AS {bucket_col}",
                f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
            )
        )
        return replicated.groupBy("shard", "block")

    candidates = (
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(bucket_and_replicate(vectors, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )


class Postings:
    """Posting lists for a set of vectors, with lower and upper bounds for each term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._lists = np.ascontiguousarray(vectors.T)
        self._least = self._lists.min(axis=1, initial=0)
        self._greatest = self._lists.max(axis=1, initial=0)

    def reaching(
        self, query: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the vectors that score at least ``threshold``."""
        upper_bounds = np.maximum(query * self._least, query * self._greatest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        # cumulative_bounds[n] is the maximum total contribution of the n lowest-bound terms.
        cumulative_bounds = [0, *accumulate(upper_bounds[terms].tolist())]
        n_non_essential = max(bisect_right(cumulative_bounds, threshold - 1) - 1, 0)

        essential_terms = terms[n_non_essential:]
        scores = np.einsum(
            "t,tv->v", query[essential_terms], self._lists[essential_terms]
        )
        rows = np.flatnonzero(scores >= threshold - cumulative_bounds[n_non_essential])
        scores = scores[rows]
        for n_remaining in reversed(range(n_non_essential)):
            if not len(rows):
                break
            term = terms[n_remaining]
            scores += query[term] * self._lists[term].take(rows)
            competitive = np.flatnonzero(
                scores >= threshold - cumulative_bounds[n_remaining]
            )
            rows = rows.take(competitive)
            scores = scores.take(competitive)
        return self._ids[rows], scores


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    n_dims = max(_vector_lengths(table).max(initial=0) for table in (block, shard))
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard, n_dims)
    chunks, start, end = [], 0, _INITIAL_CHUNK_SIZE
    while start < len(ids):
        chunks.append((ids[start], Postings(ids[start:end], vectors[start:end])))
        start, end = end, end * _CHUNK_GROWTH_FACTOR

    results: dict[int, list[tuple[int, int]]] = {}
    for query_id, query in zip(
        block["id"].to_pylist(), _to_matrix(block, n_dims), strict=True
    ):
        top_k = results.get(query_id, [])
        for min_id, postings in chunks:
            threshold = -math.inf
            if len(top_k) == k:
                kth_id, kth_score = top_k[-1]
                threshold = kth_score + int(min_id > kth_id)
            hit_ids, scores = postings.reaching(query, threshold)
            top_k = _merge_top_k(
                top_k, hit_ids[hit_ids != query_id], scores[hit_ids != query_id], k
            )
        results[query_id] = top_k

    rows = [(query_id, *hit) for query_id, top_k in results.items() for hit in top_k]
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _merge_top_k(
    top_k: list, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[tuple[int, int]]:
    """Merge new candidates with ``top_k`` and return the best ``k`` distinct ids with scores."""
    merged, seen = dict(top_k), set()
    for row in np.lexsort((ids, -scores)):
        vec_id, score = int(ids[row]), int(scores[row])
        merged[vec_id] = max(score, merged.get(vec_id, score))
        seen.add(vec_id)
        if len(seen) == k:
            break
    return sorted(merged.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def _vector_lengths(table: pa.Table) -> np.ndarray:
    return table["components"].combine_chunks().value_lengths().to_numpy()


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(table), n_dims), np.int64)
    has_value = np.arange(n_dims) < _vector_lengths(table)[:, None]
    matrix[has_value] = table["components"].combine_chunks().flatten().to_numpy()
    return matrix
