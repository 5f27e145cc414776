"""Bin-pack tokenised documents into as few training sequences as possible, with minimal splitting.

Pieces are hash-partitioned into shards of bounded size. Each shard is solved by an island-model
grouping genetic algorithm, with one Spark group per island. Between epochs, a shuffle migrates each
island's elites to the next island in the shard's ring. The search uses only piece lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feedgauge.llm import arrays
from feedgauge.llm.documents import text_or_empty
from feedgauge.llm.grouping_search import Island
from feedgauge.llm.memory import releases_memory
from feedgauge.llm.token_ids import ID_BYTES, TextEncoder
from feedgauge.operators.frames import get_shuffle_partitions
from feedgauge.storage.workspace import stash

_BATCH_BYTES = 4 << 20
_PACKING_SCHEMA = (
    "shard int, island int, sizes array<int>, packing array<int>, place int, n_bins long, "
    "evenness long"
)


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. A shard holds about ``shard_size`` pieces and wastes half a sequence."""

    shard_size: int = 8_192
    n_islands: int = 3
    population: int = 6
    n_elites: int = 2
    n_epochs: int = 3
    generations_per_epoch: int = 10
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit
    integers. An empty text yields one piece containing only the EOS token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_config = file.read()
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    @releases_memory
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_config)
            for batch_slice in arrays.slice_by_bytes(batch["text"], _BATCH_BYTES):
                encoded = encoder.encode(batch["text"][batch_slice])
                n_tokens = np.array([len(ids) // ID_BYTES + 1 for ids in encoded])
                n_pieces = -(-n_tokens // capacity)
                row_indices = np.repeat(np.arange(len(encoded)), n_pieces)
                piece_indices = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
                lengths = np.minimum(
                    n_tokens[row_indices] - piece_indices * capacity, capacity
                )
                ids = np.frombuffer(eos_bytes.join([*encoded, b""]), np.uint8)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(row_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "ids": arrays.binary_array(
                            ids, arrays.lengths_to_offsets(lengths) * ID_BYTES
                        ),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: SearchConfig | None = None
) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to rows with ``doc_id``, ``piece``, ``length``.

    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through. Every
    row is assigned, including duplicates. No shard uses more sequences than best-fit decreasing.
    """
    config = config or SearchConfig()
    pieces = stash(pieces.drop("sequence_id", "offset"))
    valid_count_expr = f"count_if(length BETWEEN 1 AND {capacity})"
    n_pieces, n_valid = pieces.selectExpr("count(*)", valid_count_expr).first()
    if n_valid < n_pieces:
        raise ValueError(f"Every piece needs a length of 1 to {capacity}")
    n_shards = max(1, math.ceil(n_pieces / config.shard_size))
    sharded = pieces.selectExpr(
        f"int(pmod(xxhash64(doc_id, piece, length), {n_shards})) AS shard",
        *("doc_id", "piece", "length", "struct(*) AS row"),
    )
    output_schema = sharded.selectExpr(
        "row", "0L AS sequence_id", "0L AS offset"
    ).schema
    return (
        _group_by_shard(sharded)
        .cogroup(_group_by_shard(_find_best_packings(sharded, capacity, config)))
        .applyInArrow(_place, output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows: ``sequence_id, ids, offsets, doc_ids``."""
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


def _group_by_shard(df: DataFrame) -> GroupedData:
    """Group by shard. Shards are equal in size, so round-robin balances better than hashing."""
    return df.repartitionById(get_shuffle_partitions(df), "shard").groupBy("shard")


def _find_best_packings(
    sharded: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Find each shard's best ``packing``: one bin id per piece, in order of decreasing length."""
    population = (
        _group_by_shard(sharded.select("shard", "length"))
        .agg(F.expr("sort_array(collect_list(int(length)), false) AS sizes"))
        .withColumn("island", F.expr(f"explode(sequence(0, {config.n_islands - 1}))"))
        .withColumn("packing", F.lit(None).cast("array<int>"))
    )
    next_island = f"(island + 1) % {config.n_islands}"
    target_islands = (
        f"IF(place < {config.n_elites}, array(island, {next_island}), array(island))"
    )
    for epoch in range(config.n_epochs):
        packings = _run_epoch(population, epoch, capacity, config)
        population = packings.withColumn("island", F.explode(F.expr(target_islands)))
    best_expr = "min_by(packing, struct(n_bins, evenness, island)) AS packing"
    return packings.where("place = 0").groupBy("shard").agg(F.expr(best_expr))


def _run_epoch(
    population: DataFrame, epoch: int, capacity: int, config: SearchConfig
) -> DataFrame:
    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        sizes = group["sizes"][0].values.to_numpy()
        island = Island(sizes, capacity, [config.seed, shard_id, island_id, epoch])
        if epoch == 0:
            packings = [island.founder(0.01 * i) for i in range(config.population)]
        else:
            # Sort so that task retries are deterministic regardless of input row order.
            packings = [packing.values.to_numpy() for packing in group["packing"]]
            packings.sort(key=np.ndarray.tobytes)
        packings = island.evolve(
            packings, config.population, config.generations_per_epoch
        )
        n_bins, evenness = zip(*map(island.cost, packings), strict=True)
        return pa.table(
            {
                "shard": np.full(len(packings), shard_id, np.int32),
                "island": np.full(len(packings), island_id, np.int32),
                "sizes": pa.array([sizes] * len(packings)),
                "packing": pa.array([packing.astype(np.int32) for packing in packings]),
                "place": np.arange(len(packings), dtype=np.int32),
                "n_bins": list(n_bins),
                "evenness": list(evenness),
            }
        )

    # An explicit partition count stops Spark from coalescing these small but expensive groups.
    repartitioned = population.repartition(
        get_shuffle_partitions(population), "shard", "island"
    )
    return repartitioned.groupBy("shard", "island").applyInArrow(
        evolve_island, _PACKING_SCHEMA
    )


def _place(pieces: pa.Table, best: pa.Table) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    bins = best["packing"][0].values.to_numpy().astype(np.int64)
    bin_order = np.argsort(bins, kind="stable")
    pieces = pieces.sort_by(sort_keys).take(bin_order)
    bins = bins[bin_order]
    starts = arrays.lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    return pa.table(
        {
            "row": pieces["row"],
            "sequence_id": best["shard"][0].as_py() << 32 | bins,
            "offset": starts - starts[np.searchsorted(bins, bins)],
        }
    )
