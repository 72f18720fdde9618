"""Utilities for processing documents in Python workers and joining the results back to the source rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plyhouse.errors import PlyhouseError
from plyhouse.llm.arrays import batch_slices

# The join key is never null: ``id`` orders the documents, and ``variant`` distinguishes texts that share an id.
KEY = ["id", "variant"]
KEY_COLUMNS = "id bigint, variant bigint"
MAX_ID = (1 << 63) - 1

MAX_BROADCAST_BYTES = 64 << 20

# Kernels allocate arrays several times the size of their input text; this batch size keeps them in the CPU cache.
_PORTION_BYTES = 1 << 20

# Per-row overhead added to the text size, so that a batch has fewer than 2**16 rows.
_BYTES_PER_ROW = 64

# The JVM and Python hold several off-heap copies of each Arrow batch, so stay well below Spark's 64 MB default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias("text")


def row_key(ids_repeat: bool = True) -> list[Column]:
    """Return the ``KEY`` columns. The variant is a hash of the text, or zero if ids are known to be unique."""
    variant = xxhash64(text_bytes()) if ids_repeat else lit(0).cast("bigint")
    return [coalesce(document_id(), lit(MAX_ID)).alias("id"), variant.alias("variant")]


def pack_with_key(documents_df: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct to avoid column name collisions, and add the key columns."""
    return documents_df.select(struct("*").alias("document"), *row_key())


def join_results(documents_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Pack the documents and left-join them to ``results_df``, which must have at most one row per key."""
    return pack_with_key(documents_df).join(results_df, KEY, "left")


def unpack(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the rows packed by ``pack_with_key``, adding or replacing the given columns."""
    document = col("document")
    for name, value in columns.items():
        document = document.withField(name, value)
    return packed_df.select(document.alias("document")).select("document.*")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def as_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from lists, NumPy arrays or Arrow arrays and cast it to ``schema``."""
    return pa.table(list(columns), names=schema.names).cast(schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each output batch as a sequence of columns.

    If the session has no explicit Arrow batch size limit, this sets a small one for the rest of the session.
    """
    schema = arrow_schema(ddl)
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from as_table(columns, schema).to_batches()

    return df.mapInArrow(process_partition, ddl)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones with about ``target_bytes`` of text each. Individual texts are never split."""
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW, target_bytes
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply ``func`` to small batches of rows with a binary ``text`` column, without a shuffle."""
    return map_batches(
        df, lambda batches: map(func, rebatch_by_text_size(batches)), ddl
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` with its closure and return a getter for tasks that caches its result per worker."""
    serialized_factory = cloudpickle.dumps(factory)
    if len(serialized_factory) > MAX_BROADCAST_BYTES:
        raise PlyhouseError(
            f"{len(serialized_factory)} bytes are too many to send to every executor."
        )
    broadcast = spark.sparkContext.broadcast({"recipe": serialized_factory})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create
