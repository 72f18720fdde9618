"""Read ``token_files`` output for training, as a single token stream split into fixed-length windows.

Each window is built by the task for the shard it starts in. If a window crosses a shard boundary, the task uses the
chunk index to read only the start of the next shard, so token ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lead

from plyhouse.llm import arrays
from plyhouse.llm.corpus import map_batches
from plyhouse.llm.encoder import ids_to_binary
from plyhouse.llm.planes import PlaneReader
from plyhouse.llm.token_files import IDS_PER_BATCH, read_index, shard_name
from plyhouse.runtime import materialize_with_metrics
from plyhouse.sources.filesystem import Folder, arrow_location


def read_token_windows(
    spark: SparkSession, folder: str, length: int, overlap: int = 0
) -> DataFrame:
    """Return ``window_id`` (zero-based), ``start`` (global token offset) and ``ids`` (little-endian 32-bit) per window.

    Windows start every ``length`` tokens, regardless of document and shard boundaries, and include ``overlap`` extra
    tokens; an overlap of 1 supplies the last token's prediction target. Windows at the end of the corpus may be
    shorter, so no tokens are dropped. An empty corpus returns no windows.
    """
    if length < 1 or overlap < 0:
        raise ValueError(
            "A window has at least one id, and its overlap cannot be negative."
        )
    shards = read_index(spark, folder).groupBy("shard")
    shards = shards.agg(
        F.min("start").alias("first"), expr("max(start + n_tokens) AS end")
    )
    # One row per shard. Each needs the successor of every shard that ends at most one window after its own end.
    window_spec = Window.orderBy("end")
    following_shards = collect_list("next").over(
        window_spec.rangeBetween(Window.currentRow, length + overlap)
    )
    shards = shards.withColumn("next", lead("shard").over(window_spec)).withColumn(
        "following", following_shards
    )
    shards, max_shard = materialize_with_metrics(shards, F.max("shard"))
    split_windows = partial(
        _split_into_windows, Folder(spark, folder).path, length, overlap
    )
    partitioned_df = shards.repartitionById((max_shard or 0) + 1, "shard")
    return map_batches(
        partitioned_df, split_windows, "window_id bigint, start bigint, ids binary"
    )


def _split_into_windows(
    folder: str, length: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with ExitStack() as stack:
            locations = (
                arrow_location(f"{folder}/{shard_name(shard_id)}")
                for shard_id in [shard["shard"], *shard["following"]]
            )
            readers = [
                PlaneReader(stack.enter_context(filesystem.open_input_file(path)))
                for filesystem, path in locations
            ]
            window_ids = np.arange(
                -(-shard["first"] // length), -(-shard["end"] // length)
            )
            batch_size = max(IDS_PER_BATCH // (length + overlap), 1)
            for batch_window_ids in (
                window_ids[i : i + batch_size]
                for i in range(0, len(window_ids), batch_size)
            ):
                ids = _read_across_shards(
                    readers,
                    int(batch_window_ids[0]) * length - shard["first"],
                    len(batch_window_ids) * length + overlap,
                )
                windows = [
                    ids[i : i + length + overlap]
                    for i in range(0, len(batch_window_ids) * length, length)
                ]
                offsets = arrays.lengths_to_offsets([len(window) for window in windows])
                yield batch_window_ids, batch_window_ids * length, ids_to_binary(
                    np.concatenate(windows), offsets
                )


def _read_across_shards(
    readers: Sequence[PlaneReader], start: int, count: int
) -> np.ndarray:
    """Read up to ``count`` token ids from consecutive shards, beginning at offset ``start`` in the first."""
    parts = []
    for reader in readers:
        parts.append(reader.read(start, min(count, reader.count - start)))
        start, count = 0, count - len(parts[-1])
    return np.concatenate(parts)
