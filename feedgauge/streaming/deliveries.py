"""Streaming ingestion of quote files from the landing zone."""

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgauge.deliveries.loads import DeliveryTable
from feedgauge.deliveries.selection import QUOTE_LAYOUT, QUOTE_PREFIX, is_delivery
from feedgauge.sources.landing import FolderLanding, Landing, TableLanding
from feedgauge.sources.stores import FolderStore
from feedgauge.storage.filesystem import FileSystem, escape_glob
from feedgauge.streaming.inputs import MAX_FILE_AGE
from feedgauge.streaming.job import StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class DeliveryIngest(StreamJob):
    """Ingests each quote file exactly once into ``received_quotes``, applying only type casts.

    Only ``.csv`` files are ingested, so a supplier can write to a temporary name and then rename.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = DeliveryTable(
            spark, root, "received_quotes", QUOTE_LAYOUT, "date_cotation"
        )

    def read(self) -> DataFrame:
        """Return the ledger entries for non-empty files."""
        return (
            self.table.ledger()
            .where("n_lines > 0")
            .select(
                "file_id",
                "n_lines",
                "n_accepted",
                "n_quarantined",
                "first_date",
                "last_date",
            )
        )

    def _take(self, landing: Landing, new_files: DataFrame) -> None:
        completed_files = new_files.where(is_delivery()).where(
            "endswith(file_name, '.csv')"
        )
        self.table.take(landing, completed_files)


class ListingIngest(DeliveryIngest):
    """Ingests a stream of ``delivery_files`` rows whose lines are already in the store."""

    def __init__(self, store: FolderStore, root: str):
        super().__init__(store.spark, root)
        self._store = store

    def store(self, rows: DataFrame, batch_id: str) -> None:
        landing = TableLanding(rows, self._store.table("delivery_lines"))
        self._take(landing, landing.under(QUOTE_PREFIX))


class FolderIngest(DeliveryIngest):
    """Ingests new files from the supplier folders under ``landing_root``.

    The stream contains only paths. Each micro-batch reads just its own files, in parallel like any
    other delivery. Spark's file source ignores hidden files (names starting with ``_`` or ``.``),
    so those are listed separately: in all folders at startup, and in each micro-batch's folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing_root: str,
        data_paths: Sequence[str],
        manifest: DataFrame | None = None,
    ):
        super().__init__(spark, root)
        self._landing_root = landing_root
        self._data_paths = data_paths
        self._manifest = manifest

    def arrivals(self, files_per_batch: int = 1000) -> DataFrame:
        """Return this job's input stream, containing the ``path`` of each new file."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        return reader.load(f"{self._all_folders()}/[!_.]*.csv").select("path")

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        self._take_paths(self._hidden_in(self._all_folders()))
        return super().start(stream, interval, state_partitions)

    def store(self, rows: DataFrame, batch_id: str) -> None:
        paths = [path for (path,) in rows.collect()]
        folders = {escape_glob(posixpath.dirname(path)) for path in paths}
        self._take_paths(
            paths + [path for folder in folders for path in self._hidden_in(folder)]
        )

    def _all_folders(self) -> str:
        # Hadoop drops escapes inside braces, so special characters are matched by a wildcard.
        suppliers = ",".join(
            re.sub(r"[,*\[\]{}\\]", "?", path) for path in self._data_paths
        )
        return f"{escape_glob(self._landing_root)}/{{{suppliers}}}/{QUOTE_PREFIX}*/csv"

    def _hidden_in(self, folder_glob: str) -> list[str]:
        return FileSystem(self.spark, self._landing_root).glob(
            f"{folder_glob}/[_.]*.csv"
        )

    def _take_paths(self, paths: Sequence[str]) -> None:
        if paths:
            root = self._landing_root
            manifest = self._manifest
            landing = FolderLanding(self.spark, self._data_paths, root, manifest)
            self._take(landing, landing.holding(paths))
