"""Run by ``test_lost_tasks`` as a Spark application of its own, because it needs a session that retries tasks."""

import sys

from pyspark.sql import SparkSession

from tests.llm.test_plans import JOBS
from tests.lost_tasks import fail_first_task_attempts


def main():
    folder, shared = sys.argv[1:]
    builder = SparkSession.builder.master("local[4, 2]").config(
        "spark.sql.shuffle.partitions", "4"
    )
    spark = (
        builder.config("spark.checkpoint.dir", shared)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")

    def result(job):
        return sorted(job(spark, folder).collect(), key=repr)

    undisturbed = {job: result(job) for job in JOBS}
    fail_first_task_attempts(type(spark.range(1)))
    for job, rows in undisturbed.items():
        assert rows and result(job) == rows, job.__name__
