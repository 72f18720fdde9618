"""Streaming aggregations that keep reports up to date as games arrive.

Spark keeps the running counts as state, and the full report is published after each micro-batch. The
state has one row per opening, per day and speed, or per dataset, so it does not grow with the number of
games and needs no watermark: late data is always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from plyhouse.features import RESULT, TIME_CONTROL, WHITE_ELO
from plyhouse.functions.codecs import speed
from plyhouse.ml.evaluation import with_predictions
from plyhouse.ml.model import OutcomeModel
from plyhouse.operators.deliveries import played_at
from plyhouse.operators.openings import results_by_opening, with_ranks
from plyhouse.operators.parsing import encoded, select_with_pushdown_barrier
from plyhouse.sources.parts import PartedTable
from plyhouse.streaming.job import StreamingJob

# Enough for state keyed by date, which has only a few rows per day or month.
_CALENDAR_PARTITIONS = 2

# Number of report versions retained per run, so that in-progress reads can finish.
MAX_RETAINED_REPORTS = 10


class SummaryJob(StreamingJob):
    """A job that outputs one table with the given ``schema``. The state partition count is fixed on first start."""

    schema: str

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        super().__init__(spark, root)
        self.state_partitions = state_partitions or self.state_partitions
        self._reports = PartedTable(spark, f"{self.root}/summary", self.schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the report. Replayed batches are written too, because evaluating a batch commits its state."""
        version = max(self._reports.parts(), default=0) + 1
        self._reports.write(version, batch_df)
        self._reports.withdraw(before=version + 1 - MAX_RETAINED_REPORTS)

    def summary(self) -> DataFrame:
        """Return the latest published summary, which is empty before the first batch."""
        return self._reports.read(self._reports.parts()[-1:])


class OpeningResults(SummaryJob):
    """Results per opening, from a stream of stored games. Names are free text, so state uses all shuffle partitions."""

    schema = """opening string, total_games bigint, white_wins bigint, black_wins bigint, draws bigint,
        white_win_rate decimal(4,3)"""

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate results by opening."""
        return results_by_opening(stream_df)

    def report(self) -> DataFrame:
        """Return all openings seen so far, with the top ten for White ranked in ``place``."""
        return with_ranks(self.summary())


class DailyActivity(SummaryJob):
    """Game statistics by date played and speed, from a stream of raw tags."""

    schema = """day date, speed string, games bigint, white_wins bigint, draws bigint, mean_white_elo double,
        late_games bigint"""
    state_partitions = _CALENDAR_PARTITIONS

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate all records that have an event time. A game is late if received over 24 hours after that time."""
        df = select_with_pushdown_barrier(
            stream_df,
            "received_at",
            played_at(),
            *map(encoded, (RESULT, WHITE_ELO, TIME_CONTROL)),
        )
        return (
            df.filter("played_at IS NOT NULL")
            .groupBy(
                expr("date(played_at) AS day"),
                speed(col("time_control")).alias("speed"),
            )
            .agg(
                expr("count(*) AS games"),
                expr("count_if(result = 2) AS white_wins"),
                expr("count_if(result = 1) AS draws"),
                expr("avg(white_elo) AS mean_white_elo"),
                expr(
                    "count_if(received_at > played_at + INTERVAL 24 HOURS) AS late_games"
                ),
            )
        )

    def report(self) -> DataFrame:
        """Return the current statistics for each day and speed."""
        return self.summary()


class ModelMonitor(SummaryJob):
    """A model's loss and accuracy per dataset, from a stream of finished games."""

    schema = "dataset_id bigint, games bigint, scored bigint, log_loss double, accuracy double"
    state_partitions = _CALENDAR_PARTITIONS

    def __init__(self, spark: SparkSession, root: str, model: OutcomeModel):
        super().__init__(spark, root)
        self.model = model

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate metrics by dataset. All games are counted, but only clean games are scored."""
        return (
            with_predictions(stream_df, self.model)
            .groupBy("dataset_id")
            .agg(
                expr("count(*) AS games"),
                expr("count(loss) AS scored"),
                expr("avg(loss) AS log_loss"),
                expr("avg(hit) AS accuracy"),
            )
        )

    def report(self, datasets_df: DataFrame) -> DataFrame:
        """Return the current metrics, with dataset names where available."""
        joined_df = self.summary().join(datasets_df, expr("dataset_id = id"), "left")
        return joined_df.select(
            "dataset_id", "name", "games", "scored", "log_loss", "accuracy"
        )
