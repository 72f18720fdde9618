"""Bin-pack document pieces into training sequences, using a grouping genetic algorithm to minimize their number.

Pieces are hash-partitioned into pools of bounded size. Each pool has the length distribution of the corpus, so
pooling adds only about 0.05% more sequences. Each pool is optimized with an island model, where every island is a
separate group of a Spark job. Between epochs, a shuffle migrates each island's best packing to the next island in
its ring. The islands carry only the lengths of the pieces, not their contents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from plyhouse.llm.corpus import arrow_schema, unpack
from plyhouse.llm.grouping_ga import Island
from plyhouse.runtime import materialize, materialize_with_metrics, parallelism

# One row per packing on an island. Only the island's best packing carries the pool's lengths.
_PACKING_SCHEMA = "pool bigint, island int, lengths array<int>, bins array<int>, bin_count bigint, evenness bigint"
_ISLANDS_PER_TASK = 32


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings.

    Each of a pool's ``islands`` keeps ``population`` packings and generates ``children`` offspring per epoch.
    """

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 5
    epochs: int = 3
    children: int = 60
    seed: int = 42


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, filling each sequence contiguously from zero.

    A row occupies ``length`` tokens and a sequence holds at most ``capacity``. A null length counts as zero; a
    negative or oversized one raises ``ValueError``. Every row is placed exactly once, so duplicates are preserved.
    The result does not depend on the cluster or the row order. Other columns pass through unless their name collides
    with an output column. Empty input yields no rows.
    """
    rows = (
        pieces.select(struct("*").alias("document"))
        .groupBy("document")
        .agg(count("*").alias("copies"))
    )
    rows = rows.selectExpr(
        "*", "int(nvl(document.length, 0)) AS length", "xxhash64(document) AS ticket"
    )
    invalid_count = F.sum(when(~col("length").between(0, capacity), col("copies")))
    rows, row_count, invalid_count = materialize_with_metrics(
        rows, zeroifnull(F.sum("copies")), invalid_count
    )
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces do not have between 0 and {capacity} tokens."
        )
    num_pools = max(1, math.ceil(row_count / config.pool_pieces))
    item_index = (
        row_number().over(Window.partitionBy("pool").orderBy(desc("length"), "ticket"))
        - 1
    )
    items = materialize(_assign_pools(rows, num_pools).withColumn("item", item_index))

    packings = items.groupBy("pool").agg(
        expr("sort_array(collect_list(length), false) AS lengths")
    )
    packings = packings.withColumn("island", explode(lit(list(range(config.islands)))))
    packings = packings.withColumn("bins", lit(None).cast("array<int>"))
    # Islands are CPU-heavy but small, so set the partition count explicitly rather than let Spark size it by bytes.
    num_islands = num_pools * config.islands
    num_partitions = max(
        num_islands // _ISLANDS_PER_TASK,
        min(num_islands, parallelism(pieces.sparkSession)),
    )
    for epoch in range(config.epochs):
        packings = _evolve(
            packings.repartition(num_partitions, "pool", "island"),
            capacity,
            config,
            epoch,
        )
    best_packings = packings.groupBy("pool").agg(
        expr("min(struct(bin_count, evenness, bins)).bins AS bins")
    )

    packed = items.join(
        best_packings.selectExpr("pool", "posexplode(bins) AS (item, bin)"),
        ["pool", "item"],
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("pool", "bin").orderBy("item")
    )
    packed = packed.withColumn("offset", cumulative_length - col("length"))
    return unpack(
        packed, sequence_id=expr("shiftleft(pool, 32) + bin"), offset=col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``token_pieces`` into one row per sequence, with ``ids``, ``length`` and ``pieces`` metadata."""
    pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
        )
    )


def _assign_pools(rows: DataFrame, num_pools: int) -> DataFrame:
    """Assign each copy of each row to a ``pool``, round-robin from the pool given by the row's ``ticket`` hash.

    Copies assigned to the same pool are shuffled as a single row and exploded afterwards.
    """
    salted = rows.withColumn(
        "turn", expr(f"explode(sequence(0, least(copies, {num_pools}) - 1))")
    )
    partitioned = salted.withColumn(
        "pool", expr(f"(pmod(ticket, {num_pools}) + turn) % {num_pools}")
    ).repartition("pool")
    exploded = partitioned.withColumn(
        "copy", expr(f"explode(sequence(turn, copies - 1, {num_pools}))")
    )
    return exploded.select("document", "length", "ticket", "pool")


def _evolve(
    packings: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Run one epoch on every island, and emit a copy of each island's best packing as a migrant to the next."""
    schema = arrow_schema(_PACKING_SCHEMA)

    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        island = Island(lengths, capacity, (config.seed, pool_id, island_id, epoch))
        assignments = sorted(
            (bins.values.to_numpy() for bins in group["bins"].drop_null()),
            key=np.ndarray.tobytes,
        )
        population = sorted(map(island.packing, assignments))[: config.population]
        if not population or population[0].bin_count > island.fewest_bins:
            population = island.evolve(
                population or island.founders(config.population), config.children
            )
        else:
            population = population[:1]
        rows = [
            {
                "pool": pool_id,
                "island": island_id,
                "bins": p.bins,
                "bin_count": p.bin_count,
                "evenness": p.evenness,
            }
            for p in population
        ]
        migrant = rows[0] | {"island": (island_id + 1) % config.islands}
        return pa.Table.from_pylist(
            [rows[0] | {"lengths": lengths}, *rows[1:], migrant], schema
        )

    return packings.groupBy("pool", "island").applyInArrow(
        evolve_island, _PACKING_SCHEMA
    )
