"""Base class for the streaming jobs."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgauge.session import setting

_SETTINGS_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that writes its output tables and checkpoint under ``root``."""

    # Jobs with a stateful aggregation in ``transform`` override this.
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``.

        Spark commits every state partition in every micro-batch and fixes the partition count on
        the first run. The default is one per core; raise ``state_partitions`` if the cluster is
        expected to grow.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, str(batch_id))
            )
            .trigger(**trigger)
        )
        if self.output_mode == "append":
            return writer.start()
        n_partitions = str(
            state_partitions or self.spark.sparkContext.defaultParallelism
        )
        # The query copies the session config at startup, so the override is only needed until then.
        with _SETTINGS_LOCK, setting(
            stream.sparkSession, "spark.sql.shuffle.partitions", n_partitions
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the job's main table."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: str) -> None:
        """Write one micro-batch. Must be idempotent, as Spark replays the batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""
