"""Spark session utilities: shared scratch storage, lineage truncation and small literal DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plyhouse.errors import PlyhouseError
from plyhouse.sources.filesystem import Folder

# Overrides the scratch root for the current thread while ``materialize_result`` runs.
_SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise PlyhouseError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{_SCRATCH.get() or _scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/plyhouse"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics for deciding whether to broadcast the table in a later join.
    """
    return _write_and_read(
        rows, scratch_folder(rows.sparkSession, "table"), partition_by
    )


@contextmanager
def temporary_table(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary table. It is deleted on exit, so no result may still reference it."""
    spark = rows.sparkSession
    with Folder(spark, _scratch_root(spark)).temporary_subfolder() as temp_dir:
        yield _write_and_read(rows, f"{temp_dir}/table", partition_by)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate scratch tables it created."""
    result_path = scratch_folder(spark, "table")
    with Folder(spark, _scratch_root(spark)).temporary_subfolder() as temp_dir:
        token = _SCRATCH.set(temp_dir)
        try:
            return _write_and_read(build_fn(), result_path, ())
        finally:
            _SCRATCH.reset(token)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column, partition_by: Sequence[str] = ()
) -> tuple:
    """Materialize ``rows`` and return the DataFrame, followed by each aggregate's value observed during the write."""
    observation = Observation()
    metric_names = [f"aggregate_{index}" for index in range(len(aggregates))]
    metric_exprs = (
        aggregate.alias(name) for aggregate, name in zip(aggregates, metric_names)
    )
    materialized_df = materialize(
        rows.observe(observation, *metric_exprs), *partition_by
    )
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in metric_names)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on query completion instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session settings. Skip values already in effect, as another context may manage them."""
    original_values = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if original_values[key] != settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_values[key])


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert rows of Python values to an Arrow table matching the given Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)
