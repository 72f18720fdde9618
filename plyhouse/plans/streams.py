"""Replay archive tables through the streaming jobs in rounds, restarting the job after each round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, floor, lit, rand

from plyhouse.plans.workspace import load_saved_model
from plyhouse.runtime import scratch_folder
from plyhouse.sources.archive import read_table
from plyhouse.sources.store import collect_datasets
from plyhouse.streaming.feeds import DEFAULT_REPLAY_ROUNDS, replay
from plyhouse.streaming.learning import OnlineTraining
from plyhouse.streaming.predictions import PredictionJob
from plyhouse.streaming.summaries import DailyActivity, ModelMonitor, OpeningResults
from plyhouse.streaming.upserts import CurrentGames, PlayerRatings


def stream_opening_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate results by opening and rank the top ten for White."""
    job = OpeningResults(spark, scratch_folder(spark, "openings"))
    replay(read_table(spark, folder, "games"), job)
    return job.report()


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed games by date played and speed, including all late-arriving records."""
    job = DailyActivity(spark, scratch_folder(spark, "activity"))
    replay(read_table(spark, folder, "game_tags"), job)
    return job.report()


def stream_games_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest record for each game from a stream containing duplicates and corrections."""
    job = CurrentGames(spark, scratch_folder(spark, "current"))
    replay(read_table(spark, folder, "game_tags"), job)
    job.close()
    return job.report()


def stream_player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Track each player's latest and peak rating per speed from an out-of-order stream of games."""
    job = PlayerRatings(spark, scratch_folder(spark, "ratings"))
    replay(read_table(spark, folder, "game_tags"), job)
    job.close()
    return job.report()


def stream_outcome_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed prediction requests exactly once and quarantine invalid requests."""
    job = PredictionJob(
        spark, scratch_folder(spark, "predictions"), load_saved_model(spark, folder)
    )
    replay(read_table(spark, folder, "predict_requests"), job)
    return job.report()


def stream_model_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the saved model's loss and accuracy per dataset on a stream of finished games."""
    job = ModelMonitor(
        spark, scratch_folder(spark, "monitor"), load_saved_model(spark, folder)
    )
    replay(read_table(spark, folder, "games"), job)
    return job.report(read_table(spark, folder, "datasets"))


def stream_outcome_train(
    spark: SparkSession, folder: str, rounds: int = DEFAULT_REPLAY_ROUNDS
) -> DataFrame:
    """Train the network incrementally on datasets in name order, evaluating on each before training on it."""
    datasets = read_table(spark, folder, "datasets")
    dataset_ids = [
        dataset.id
        for dataset in sorted(
            collect_datasets(datasets), key=lambda dataset: dataset.name
        )
    ]
    # Add a random offset to each game's dataset position so that round boundaries can also fall within a dataset.
    position = array_position(
        lit(dataset_ids).cast("array<bigint>"), col("dataset_id")
    ) + rand(seed=0)
    job = OnlineTraining(spark, scratch_folder(spark, "online"), lambda: datasets)
    replay(
        read_table(spark, folder, "games"),
        job,
        rounds,
        wave=floor(position * rounds / (len(dataset_ids) + 1)),
    )
    job.close()
    return job.report()
