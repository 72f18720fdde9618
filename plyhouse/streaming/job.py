"""Base class for streaming jobs with checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plyhouse.sources.filesystem import Folder

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``root``.

    Spark replays the last micro-batch after a failure. To keep appends idempotent, each batch is stored
    as a part keyed by its batch ID, and existing parts are never rewritten.
    """

    # Jobs with small aggregation state set this; otherwise the state gets one partition per shuffle partition.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path

    def summarise(self, stream_df: DataFrame) -> DataFrame | None:
        """Return an aggregation to pass to ``write_batch`` in complete mode, or None to pass the input rows."""
        return None

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` by default."""
        summary_df = self.summarise(stream_df)
        writer = (
            stream_df.writeStream
            if summary_df is None
            else summary_df.writeStream.outputMode("complete")
        )
        writer = writer.foreachBatch(self.write_batch).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session config on start, so the original value can be restored right afterwards.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS, self.state_partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()
