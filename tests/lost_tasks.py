"""Run by ``test_lost_tasks`` as a separate Spark application because it needs a session with task retries enabled."""

import sys

import numpy as np
from pyspark import TaskContext
from pyspark.sql import SparkSession

from plyhouse.ml.pipeline import OutcomePipeline
from plyhouse.plans import dumps, ingestion
from plyhouse.sources.archive import read_table
from plyhouse.sources.pgn_sink import PgnWriter


def fail_first_task_attempts(dataframe_cls):
    """Patch Python tasks to fail on their first attempt, after all their work and side effects have completed."""
    map_in_arrow = dataframe_cls.mapInArrow
    write = PgnWriter.write

    def fail_on_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def write_then_fail(writer, batches):
        commit_message = write(writer, batches)
        fail_on_first_attempt()
        return commit_message

    def map_then_fail(df, func, schema):
        def run_attempt(batches):
            yield from func(batches)
            fail_on_first_attempt()

        return map_in_arrow(df, run_attempt, schema)

    dataframe_cls.mapInArrow, PgnWriter.write = map_then_fail, write_then_fail


def results(spark, archive_dir):
    tables = [
        sorted(job(spark, archive_dir).collect())
        for job in (ingestion.ingest_backfill, dumps.pgn_export)
    ]
    run = (
        OutcomePipeline(hidden=[8, 4], batch_size=64, epochs=2)
        .fit(read_table(spark, archive_dir, "games"))
        .run
    )
    return tables, run.history, run.network.tensors


def main():
    archive_dir, checkpoint_dir = sys.argv[1:]
    builder = SparkSession.builder.master("local[4, 2]").config(
        "spark.sql.shuffle.partitions", "8"
    )
    spark = (
        builder.config("spark.checkpoint.dir", checkpoint_dir)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    baseline = results(spark, archive_dir)
    fail_first_task_attempts(type(spark.range(1)))
    np.testing.assert_equal(results(spark, archive_dir), baseline)
