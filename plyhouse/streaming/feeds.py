"""Parquet streaming sources: read a live folder, or replay a stored table as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import rand
from pyspark.sql.types import StructType

from plyhouse.runtime import scratch_folder
from plyhouse.sources.filesystem import Folder
from plyhouse.streaming.job import StreamingJob

DEFAULT_REPLAY_ROUNDS = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively. Move files in only after they are fully written."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def replay(
    df: DataFrame,
    job: StreamingJob,
    waves: int = DEFAULT_REPLAY_ROUNDS,
    wave: Column | None = None,
) -> None:
    """Replay a stored table through a new streaming job, for backfills or testing.

    Rows are delivered in ``waves`` rounds. The job stops after each round and restarts from its checkpoint.
    ``wave`` gives each row's zero-based round; by default, rows are assigned to rounds at random.
    """
    spark = df.sparkSession
    feed_folder = Folder(spark, scratch_folder(spark, "feed"))
    wave = (rand(seed=0) * waves).cast("int") if wave is None else wave
    df.withColumn("wave", wave).write.partitionBy("wave").parquet(
        f"{feed_folder.path}/waiting"
    )
    source_folder = Folder(spark, f"{feed_folder.path}/arrived")
    source_folder.create()
    stream_df = read_parquet_stream(spark, source_folder.path, df.schema)
    for round_index in range(waves):
        if feed_folder.has(f"waiting/wave={round_index}"):
            feed_folder.rename(f"waiting/wave={round_index}", f"arrived/{round_index}")
            job.catch_up(stream_df)
