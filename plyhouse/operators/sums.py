"""Sum NumPy arrays computed by each Spark task. This is the only aggregation that iterative model fitting needs."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from plyhouse.runtime import parallelism

# Above this many tasks, use a two-level tree aggregation so that no single process receives every partial sum.
MAX_TASKS_PER_SUM = 32

NamedArrays = Iterable[tuple[str, np.ndarray]]

_SCHEMA = "name string, array binary"


def sum_over_tasks(
    df: DataFrame, map_func: Callable[[Iterator[pa.RecordBatch]], NamedArrays]
) -> dict[str, np.ndarray]:
    """Apply ``map_func`` to each partition and sum the resulting arrays by name.

    Array sizes must not grow with the row count.
    """
    sums = df.mapInArrow(
        lambda batches: _encode(_sum_by_name(map_func(batches))), _SCHEMA
    )
    if (num_tasks := parallelism(df.sparkSession)) > MAX_TASKS_PER_SUM:
        grouped = sums.withColumn("task", spark_partition_id()).repartitionById(
            math.isqrt(num_tasks), "task"
        )
        sums = grouped.mapInArrow(
            lambda batches: _encode(_sum_by_name(_decode(batches))), _SCHEMA
        )
    return _sum_by_name(_decode(sums.toArrow().to_batches()))


def _sum_by_name(arrays: NamedArrays) -> dict[str, np.ndarray]:
    sums = {}
    for name, array in arrays:
        sums[name] = sums.get(name, 0) + array
    return sums


def _encode(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for name, array in sums.items():
        np.save(buffer := io.BytesIO(), array)
        yield pa.record_batch({"name": [name], "array": [buffer.getvalue()]})


def _decode(batches: Iterable[pa.RecordBatch]) -> NamedArrays:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["name"], np.load(io.BytesIO(row["array"]))
