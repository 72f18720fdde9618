"""Write and read a corpus as binary files of token ids, ordered by ``doc_id``.

A folder contains numbered shards in the ``planes`` format and a Parquet table, ``index``, with the location of each
document. Texts are range-partitioned by id in a single shuffle, and each task tokenises its partition directly into
a shard. Converting shard-local offsets to global offsets requires only one token total per shard.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from plyhouse.errors import PlyhouseError
from plyhouse.llm import arrays
from plyhouse.llm.corpus import (
    KEY,
    document_id,
    map_batches,
    cache_per_worker,
    row_key,
    text_bytes,
    rebatch_by_text_size,
)
from plyhouse.llm.encoder import Encoder, ids_to_binary
from plyhouse.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from plyhouse.runtime import materialize, parallelism, temporary_table
from plyhouse.sources.filesystem import Folder, arrow_location, escape_glob

_LOCATION_SCHEMA = "doc_id bigint, n_tokens bigint, shard int, offset bigint"
INDEX_SCHEMA = f"{_LOCATION_SCHEMA}, start bigint"

IDS_PER_BATCH = 1 << 19


def shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:07d}.planes"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: PlaneLayout = PlaneLayout(),
    shard_bytes: int = 32 << 20,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new folder.

    Texts are encoded with the tokenizer in ``tokenizer_file``, without special tokens. Each shard covers about
    ``shard_bytes`` of text. Shards are staged and renamed once complete, and the index is written last, so failed or
    retried tasks never expose partial output.

    Null or empty text encodes to just ``end_id``, and invalid UTF-8 bytes are decoded as replacement characters. A
    document is never split across shards. Null ids sort last. Rows with duplicate ids are all written, in an order
    determined by their text. Other columns are ignored, and empty input produces an empty index and no shards.
    """
    spark = documents.sparkSession
    target = Folder(documents.sparkSession, folder)
    if target.file_sizes() or target.subfolders():
        raise PlyhouseError(f"{target.path} is not empty.")
    encoder = cache_per_worker(
        spark, partial(Encoder, Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    texts_df = documents.select(document_id(), *row_key(), text_bytes())
    total_bytes = texts_df.agg(F.sum(length("text") + 1)).first()[0] or 0
    num_shards = max(math.ceil(total_bytes / shard_bytes), parallelism(spark))
    sorted_df = (
        texts_df.repartitionByRange(num_shards, *KEY)
        .sortWithinPartitions(KEY)
        .select("doc_id", "text")
    )

    with target.temporary_subfolder() as staging_dir:
        write_shard = partial(
            _write_shard, encoder, end_id, layout, staging_dir, target.path
        )
        with temporary_table(
            map_batches(sorted_df, write_shard, _LOCATION_SCHEMA)
        ) as locations_df:
            shard_start = expr(
                "sum(sum(n_tokens)) OVER (ORDER BY shard) - sum(n_tokens) AS before"
            )
            index_df = locations_df.join(
                materialize(locations_df.groupBy("shard").agg(shard_start)), "shard"
            )
            index_df = index_df.selectExpr(
                *locations_df.columns, "before + offset AS start"
            ).sortWithinPartitions("start")
            with target.new_subfolder("index") as path:
                index_df.write.parquet(path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document location index (``INDEX_SCHEMA``) of a completed write."""
    source = Folder(spark, folder)
    if not source.has("index"):
        raise PlyhouseError(f"{source.path} holds no finished token files.")
    return spark.read.schema(INDEX_SCHEMA).parquet(escape_glob(f"{source.path}/index"))


def read_token_files(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian 32-bit) for each document.

    ``where`` filters on the index columns; only chunks containing matching documents are read.
    """
    source = Folder(spark, folder)
    index_df = read_index(spark, folder).filter(where)
    # Each index row expands to a whole document, so Spark must not size these partitions by input size.
    min_shard, max_shard = index_df.agg(F.min("shard"), F.max("shard")).first()
    partitioned_df = index_df.repartitionById(
        (max_shard or 0) - (min_shard or 0) + 1, "shard"
    ).sortWithinPartitions("start")
    return map_batches(
        partitioned_df,
        partial(_read_documents, source.path),
        "doc_id bigint, start bigint, ids binary",
    )


def _write_shard(
    encoder: Callable[[], Encoder],
    end_id: int,
    layout: PlaneLayout,
    workshop: str,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    text_batches = rebatch_by_text_size(batches)
    shard_id = TaskContext.get().partitionId()
    if (first_batch := next(text_batches, None)) is None:
        return
    filesystem, staging_path = arrow_location(f"{workshop}/{uuid.uuid4().hex}")
    with filesystem.open_output_stream(staging_path) as stream:
        writer = PlaneWriter(stream, layout)
        for batch in chain([first_batch], text_batches):
            ids, offsets = encoder().encode_ended(batch["text"], end_id)
            yield batch["doc_id"], np.diff(offsets), np.full(
                len(batch), shard_id
            ), writer.count + offsets[:-1]
            writer.append(ids)
        writer.finish()
    filesystem.move(staging_path, arrow_location(f"{folder}/{shard_name(shard_id)}")[1])


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Read the token ids for a partition of index rows, which must all belong to the same shard."""
    for batch in filter(len, batches):
        filesystem, path = arrow_location(
            f"{folder}/{shard_name(batch['shard'][0].as_py())}"
        )
        with filesystem.open_input_file(path) as file:
            reader = PlaneReader(file)
            for row_slice in arrays.batch_slices(
                batch["n_tokens"].to_numpy(), IDS_PER_BATCH
            ):
                rows = batch[row_slice]
                ids = np.concatenate(
                    list(
                        map(
                            reader.read,
                            rows["offset"].to_pylist(),
                            rows["n_tokens"].to_pylist(),
                        )
                    )
                )
                yield rows["doc_id"], rows["start"], ids_to_binary(
                    ids, arrays.lengths_to_offsets(rows["n_tokens"].to_numpy())
                )
