"""Upsert a stream of raw tags into tables with one current row per game or per player.

These tables grow with the data and corrections can arrive at any time, so they are not kept as streaming
state, which no watermark could bound. Each micro-batch is reduced to one row per key and written as a
delta, without reading existing data. Deltas are compacted into the base table when they exceed its size,
so on average a row is rewritten only a few times. Compaction also runs when the job is closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from plyhouse.features import (
    BLACK_ELO,
    STANDARD_FEATURES,
    TIME_CONTROL,
    WHITE_ELO,
    Features,
    stored_columns,
)
from plyhouse.functions.codecs import speed
from plyhouse.operators.deliveries import (
    current_games,
    encode_deliveries,
    has_site,
    keep_latest,
    played_at,
)
from plyhouse.operators.parsing import encoded, select_with_pushdown_barrier
from plyhouse.operators.players import is_player
from plyhouse.sources.archive import SCHEMAS
from plyhouse.sources.parts import PartedTable
from plyhouse.streaming.job import StreamingJob


class MergedTable:
    """A merge-on-read table with one delta per batch.

    ``combine`` must reduce its input to one row per key and accept its own output as input.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._combine = combine
        self.deltas = PartedTable(spark, f"{root}/deltas", schema)
        # Compacted part N covers all batches through N, so older parts and deltas are no longer read.
        self._folded = PartedTable(spark, f"{root}/folded", schema)

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. The cost depends only on the batch size unless compaction is triggered."""
        if batch_id > max(self._folded.parts(), default=-1):
            self.deltas.write(batch_id, self._combine(df))
        base, deltas = self._current_parts()
        oldest_size, *newer_sizes = *map(self._folded.size, base), *map(
            self.deltas.size, deltas
        )
        if sum(newer_sizes) > oldest_size:
            self.fold()

    def read(self) -> DataFrame:
        """Return the current rows, merging the base snapshot with any newer deltas."""
        base, deltas = self._current_parts()
        base_df = self._folded.read(base)
        return (
            self._combine(base_df.union(self.deltas.read(deltas))).select(
                base_df.columns
            )
            if deltas
            else base_df
        )

    def fold(self) -> None:
        """Compact the deltas into a new base snapshot with one row per key. Concurrent readers are unaffected."""
        for last_batch_id in self._current_parts()[1][-1:]:
            self._folded.write(last_batch_id, self.read())

    def close(self) -> None:
        """Compact, then remove superseded parts written by this instance. Those parts must have no active readers."""
        self.fold()
        for last_batch_id in self._folded.parts()[-1:]:
            self._folded.withdraw(last_batch_id)
            self.deltas.withdraw(last_batch_id + 1)

    def _current_parts(self) -> tuple[list[int], list[int]]:
        base = self._folded.parts()[-1:]
        return base, [
            part for part in self.deltas.parts() if part > max(base, default=-1)
        ]


class CurrentGames(StreamingJob):
    """Maintains the latest record per game in ``games``. Records without a site go to ``unidentified``."""

    def __init__(
        self, spark: SparkSession, root: str, features: Features = STANDARD_FEATURES
    ):
        super().__init__(spark, root)
        self.features = features
        id_schema = "site string, received_at timestamp_ntz, record_id bigint, dataset string, played_at timestamp_ntz"
        schema = f"{id_schema}, {stored_columns(features)}, deliveries bigint"
        self.games = MergedTable(spark, f"{self.root}/games", schema, current_games)
        self.unidentified = PartedTable(
            spark, f"{self.root}/unidentified", SCHEMAS["game_tags"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert new and corrected games. A stale record only increments the ``deliveries`` count."""
        self.games.merge(encode_deliveries(batch_df, self.features), batch_id)
        self.unidentified.write(batch_id, batch_df.filter(~has_site()))

    def close(self) -> None:
        """Compact to one stored row per game. Stop the stream first; it can be restarted later."""
        self.games.close()

    def report(self) -> DataFrame:
        """Return the latest record for each game."""
        return self.games.read().drop("received_at")


class PlayerRatings(StreamingJob):
    """Maintains each player's latest and peak rating per speed in ``ratings``."""

    _KEYS = ("player", "speed")
    _ORDER = ("last_played", "record_id", "is_white")
    _SCHEMA = """player string, speed string, last_played timestamp_ntz, record_id bigint, is_white boolean,
        latest_elo smallint, peak_elo smallint"""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ratings = MergedTable(
            spark, f"{self.root}/ratings", self._SCHEMA, self._combine
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert both players' ratings per game. An out-of-order game can update the peak but not the latest rating."""
        columns = map(encoded, (WHITE_ELO, BLACK_ELO, TIME_CONTROL))
        unpivot_expr = (
            "stack(2, white_tag, true, white_elo, black_tag, false, black_elo)"
        )
        df = select_with_pushdown_barrier(
            batch_df, "record_id", "white_tag", "black_tag", played_at(), *columns
        ).select(
            expr(f"{unpivot_expr} AS (player, is_white, latest_elo)"),
            speed(col("time_control")).alias("speed"),
            col("played_at").alias("last_played"),
            "record_id",
        )
        ratings_df = (
            df.filter(is_player(col("player")))
            .dropna()
            .withColumn("peak_elo", col("latest_elo"))
        )
        self.ratings.merge(ratings_df, batch_id)

    def _combine(self, ratings_df: DataFrame) -> DataFrame:
        return keep_latest(
            ratings_df, self._KEYS, self._ORDER, peak_elo=F.max("peak_elo")
        )

    def close(self) -> None:
        """Compact to one stored row per player and speed. Stop the stream first; it can be restarted later."""
        self.ratings.close()

    def report(self) -> DataFrame:
        """Return the current ratings for each player and speed."""
        return self.ratings.read().select(
            *self._KEYS, "latest_elo", "last_played", "peak_elo"
        )
