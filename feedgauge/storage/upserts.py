"""Merge-on-read tables on plain Parquet, where upsert cost scales with the rows changed.

Each batch writes the new state of its keys as a *layer*, a directory committed with a single rename.
A row in a newer layer supersedes rows with the same key in older layers. Layers of similar size are
periodically compacted, so the layer count and write amplification grow only logarithmically with
table size. Each table supports one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.sql import is_in, literal
from feedgauge.operators.frames import union_by_name, estimate_num_partitions
from feedgauge.operators.sieves import with_may_match
from feedgauge.session import use_small_splits
from feedgauge.storage.filesystem import BACKUP_FOLDER, FileSystem, escape_glob
from feedgauge.storage.tables import (
    Partitioning,
    get_partition_values,
    read_or_empty,
    replace_table,
)
from feedgauge.storage.workspace import scratch

_LAYERS_PER_COMPACTION = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Path within a layer, hidden from data scans, that stores its keys that also exist in older layers.
_REPLACED_KEYS = "_replaces/keys"


class _Layer(NamedTuple):
    """A layer containing the result of batches ``first`` through ``last``."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> "_Layer":
        return cls(*map(int, name.removeprefix("layer=").split("-")))

    @property
    def name(self) -> str:
        return f"layer={self.first:010}-{self.last:010}"


class UpsertTable:
    """A keyed table where ``combine`` reduces the union of stored and incoming rows to one per key.

    Rows are sorted by ``keys``, so a batch can skip stored rows outside its range of the leading key.
    If ``partitioned`` is set, the table is partitioned by the leading key, which suits days and months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        partitioned: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._combine = combine
        self._folders = self._keys[:1] if partitioned else []
        self._files = FileSystem(spark, path)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._layers())

    def nearby(self, updates_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows matching ``updates_df``, pruned by the leading key."""
        layers = self._layers()
        leading_key = self._keys[0]
        if not layers:
            return self._current(layers, "false")
        if self._folders:
            predicate = is_in(
                leading_key, get_partition_values(updates_df, leading_key)
            )
        else:
            predicate = range_predicate_sql(updates_df, leading_key)
        return self._current(layers, f"{predicate} OR {leading_key} IS NULL")

    def has(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has already been merged."""
        return (
            self._files.exists(f"{self._path}/_merged/{batch_id}")
            or batch_id == self._last_batch()
        )

    def upsert(self, batch_id: str, updates_df: DataFrame) -> None:
        """Upsert rows into the table, unless ``batch_id`` has already been merged."""
        if not self.has(batch_id):
            self._add_layer(batch_id, self._new_state(updates_df))

    def put(self, batch_id: str, df: DataFrame) -> None:
        """Upsert rows that already hold the complete new state of their keys, skipping ``combine``."""
        if not self.has(batch_id):
            self._add_layer(batch_id, self._arranged(df))

    def compact(self) -> None:
        """Compact the table into a single layer that any Parquet reader can read directly."""
        self._merge_layers(self._layers())

    def _new_state(self, updates_df: DataFrame) -> DataFrame:
        keys_df = updates_df.select(*self._keys).distinct().alias("other")
        matched_df = (
            self.nearby(updates_df)
            .alias("own")
            .join(keys_df, self._same_key(), "left_semi")
        )
        return self._arranged(self._combine(matched_df.unionByName(updates_df)))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column, if any, before writing."""
        return df.hint("rebalance", *self._folders) if self._folders else df

    def _add_layer(self, batch_id: str, df: DataFrame) -> None:
        # Each layer stores its batch ID so that one rename commits both. Write the permanent
        # marker for the previous batch here.
        if previous_batch_id := self._last_batch():
            self._files.write_text(f"{self._path}/_merged/{previous_batch_id}")
        batch_number = max((layer.last for layer in self._layers()), default=0) + 1
        self._publish(df, _Layer(batch_number, batch_number), batch_id)
        self._merge_layers(self._similar_in_size())

    def _same_key(self) -> list:
        return [F.expr(f"own.{key} <=> other.{key}") for key in self._keys]

    def _current(self, layers: Sequence[_Layer], condition: str = "true") -> DataFrame:
        df = self._scan(layers).where(condition)
        if len(layers) > 1:
            newer_keys_df = (
                self._scan(layers[1:]).where(condition).select(*self._keys, "layer")
            )
            df = self._not_hidden(df, newer_keys_df)
        return df.drop("layer")

    def _not_hidden(self, df: DataFrame, newer_keys_df: DataFrame) -> DataFrame:
        is_superseded = [*self._same_key(), F.expr("own.layer < other.layer")]
        return df.alias("own").join(
            newer_keys_df.alias("other"), is_superseded, "left_anti"
        )

    def _scan(self, layers: Sequence[_Layer]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, layer string")
        if layers:
            reader = reader.option("basePath", self._path)
        return reader.parquet(
            *(escape_glob(f"{self._path}/{layer.name}") for layer in layers)
        )

    def _all_layers(self) -> list[_Layer]:
        return [_Layer.named(entry.name) for entry in self._files.children(self._path)]

    def _layers(self) -> list[_Layer]:
        """Return active layers, oldest first, ignoring stale ones from an interrupted compaction."""
        active_layers: list[_Layer] = []
        for layer in sorted(
            self._all_layers(), key=lambda layer: (layer.first, -layer.last)
        ):
            if not active_layers or layer.first > active_layers[-1].last:
                active_layers.append(layer)
        return active_layers

    def _last_batch(self) -> str | None:
        layers = self._layers()
        return (
            self._files.read_text(f"{self._path}/{layers[-1].name}/_batch")
            if layers
            else None
        )

    def _similar_in_size(self) -> list[_Layer]:
        """Select the newest layers for size-tiered compaction, or none if too few qualify.

        The selection starts at the oldest layer that is no larger than all newer layers combined.
        """
        layers = self._layers()
        if len(layers) < _LAYERS_PER_COMPACTION:
            return []
        sizes = [self._files.size(f"{self._path}/{layer.name}") for layer in layers]
        start_indices = range(len(layers) - _LAYERS_PER_COMPACTION + 1)
        return next(
            (layers[i:] for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])), []
        )

    def _merge_layers(self, layers: Sequence[_Layer]) -> None:
        if len(layers) > 1:
            merged_layer = _Layer(layers[0].first, layers[-1].last)
            self._publish(
                self._arranged(self._current(layers)), merged_layer, self._last_batch()
            )
        for layer in set(self._all_layers()) - set(self._layers()):
            self._files.move(
                f"{self._path}/{layer.name}",
                f"{self._path}/{BACKUP_FOLDER}/{layer.name}",
            )

    def _publish(self, df: DataFrame, layer: _Layer, batch_id: str) -> None:
        with self._files.staging(self._path) as staging_path:
            df.sortWithinPartitions(*self._keys).write.partitionBy(
                *self._folders
            ).parquet(staging_path)
            self._files.write_text(f"{staging_path}/_batch", batch_id)
            self._files.publish(staging_path, f"{self._path}/{layer.name}")


class BulkUpsertTable(UpsertTable):
    """A partitioned table for wide rows that ``combine`` barely reduces, such as individual quotes.

    A batch is shuffled once into bounded key ranges, then combined and written in those partitions.
    Merges and reads shuffle a stored row only if a newer row may share its key. Each merge records
    the keys it replaced, so readers do not have to compare all keys to find them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, keys, combine, partitioned=True)

    def upsert(self, batch_id: str, updates_df: DataFrame) -> None:
        with use_small_splits(self._spark):
            if not self._layers():
                super().upsert(batch_id, updates_df)
            elif not self.has(batch_id):
                with scratch(self._spark) as materialize:
                    matched_df = materialize(self._touched_by(updates_df))
                    self._add_layer(batch_id, self._new_state(updates_df, matched_df))
                    self._note_replaced(matched_df)

    def _touched_by(self, updates_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``updates_df``."""
        keys_df = self._in_folders_of(self._layers(), updates_df.select(*self._keys))
        candidates_df = (
            with_may_match(self.nearby(updates_df), keys_df)
            .where("_may_match")
            .alias("own")
        )
        matched_df = candidates_df.join(
            keys_df.distinct().alias("other"), self._same_key(), "left_semi"
        )
        return matched_df.drop("_may_match")

    def _new_state(
        self, updates_df: DataFrame, matched_df: DataFrame | None = None
    ) -> DataFrame:
        versions_df = (
            updates_df if matched_df is None else matched_df.unionByName(updates_df)
        )
        return self._combine(
            versions_df.repartitionByRange(
                estimate_num_partitions(updates_df), *self._keys
            )
        )

    def _note_replaced(self, matched_df: DataFrame) -> None:
        latest_layer = self._layers()[-1]
        # If the layer was compacted immediately, it also holds keys replaced by other batches.
        if latest_layer.first == latest_layer.last:
            keys_df = matched_df.select(*self._keys)
            replace_table(
                keys_df,
                self._path_of(latest_layer),
                _REPLACED_KEYS,
                Partitioning(self._folders),
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(estimate_num_partitions(df), *self._keys)

    def _current(self, layers: Sequence[_Layer], condition: str = "true") -> DataFrame:
        if len(layers) < 2:
            return super()._current(layers, condition)
        key_paths = {layer: self._path_of_hiding_keys(layer) for layer in layers[1:]}
        newer_keys_df = union_by_name(
            read_or_empty(self._spark, path, self._schema)
            .where(condition)
            .select(
                *self._keys, F.lit(layer.name.removeprefix("layer=")).alias("layer")
            )
            for layer, path in key_paths.items()
        )
        newer_keys_df = self._in_folders_of(layers[:-1], newer_keys_df)
        older_df = with_may_match(
            self._scan(layers[:-1]).where(condition), newer_keys_df.drop("layer")
        )
        may_be_superseded = f"_may_match AND {self._has_folder_in(key_paths.values())}"
        return (
            self._not_hidden(older_df.where(may_be_superseded), newer_keys_df)
            .unionByName(older_df.where(f"NOT ({may_be_superseded})"))
            .drop("_may_match")
            .unionByName(self._scan(layers[-1:]).where(condition))
            .drop("layer")
        )

    def _path_of(self, layer: _Layer) -> str:
        return f"{self._path}/{layer.name}"

    def _path_of_hiding_keys(self, layer: _Layer) -> str:
        """Return the path of a layer's replaced keys.

        If they were not recorded, fall back to the whole layer, as any row may supersede an older one.
        """
        keys_path = f"{self._path_of(layer)}/{_REPLACED_KEYS}"
        return keys_path if self._files.exists(keys_path) else self._path_of(layer)

    def _in_folders_of(self, layers: Sequence[_Layer], df: DataFrame) -> DataFrame:
        return df.where(self._has_folder_in(map(self._path_of, layers)))

    def _has_folder_in(self, paths: Iterable[str]) -> str:
        """Build a SQL predicate for leading keys that are null or have a partition under ``paths``."""
        leading_key = self._keys[0]
        names = [entry.name for path in paths for entry in self._files.children(path)]
        partition_values = {unquote(name.partition("=")[2]) for name in names} - {
            _NULL_PARTITION
        }
        return (
            f"({is_in(leading_key, sorted(partition_values))} OR {leading_key} IS NULL)"
        )


def range_predicate_sql(df: DataFrame, column: str) -> str:
    """Build a SQL BETWEEN predicate from the column's min and max values, for file skipping."""
    min_value, max_value = df.selectExpr(f"min({column})", f"max({column})").first()
    return f"{column} BETWEEN {literal(min_value)} AND {literal(max_value)}"
