"""Test helpers for building small archives and comparing rows."""

from __future__ import annotations

import math
import shutil
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame, SparkSession

from plyhouse.sources.archive import SCHEMAS

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def write_archive(
    folder: Path, models_from: str | None = None, **tables: list[dict]
) -> str:
    """Write the given rows as an archive and return its path. Omitted columns are null and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.replace("`", "").split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    for name in ("model_tensors", "model_files") if models_from else ():
        shutil.copyfile(f"{models_from}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def query_duckdb(folder: str, query: str) -> duckdb.DuckDBPyConnection:
    """Execute a query in DuckDB with the archive's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.execute(query)


def compress(text: str | bytes, frame_bytes: int = 1 << 30) -> bytes:
    """Compress text with zstd, starting a new frame every ``frame_bytes`` input bytes, even mid-character."""
    data = text.encode() if isinstance(text, str) else text
    return b"".join(
        zstandard.compress(data[i : i + frame_bytes])
        for i in range(0, len(data) or 1, frame_bytes)
    )


def make_pgn(moves: str = "1. e4 e5 1-0", **tags: object) -> str:
    lines = [
        f'[{name} "{value}"]' for name, value in {"Event": "Test game", **tags}.items()
    ]
    return "\n".join([*lines, "", moves])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far by all jobs in a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float | list)])


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
