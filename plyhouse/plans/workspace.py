"""Writable working copies of an archive's store, landing folder and training run log."""

from __future__ import annotations

from pyspark.sql import SparkSession

from plyhouse.ml.model import OutcomeModel
from plyhouse.ml.persistence import ModelFolder
from plyhouse.ml.runlog import RunLog
from plyhouse.runtime import scratch_folder
from plyhouse.sources.archive import read_table
from plyhouse.sources.export import restore_files
from plyhouse.sources.landing import LandingFolder
from plyhouse.sources.store import GameStore


def open_store(spark: SparkSession, folder: str) -> GameStore:
    """Create a store populated with the archive's datasets and games."""
    store = GameStore(spark, scratch_folder(spark, "store"))
    store.restore(
        read_table(spark, folder, "datasets"), read_table(spark, folder, "games")
    )
    return store


def open_landing(
    spark: SparkSession, folder: str, path: str | None = None
) -> LandingFolder:
    """Restore dump files from the archive's blocks into a landing folder, by default a new scratch folder."""
    landing = LandingFolder(spark, path or scratch_folder(spark, "landing"))
    restore_files(read_table(spark, folder, "dump_blocks"), landing.path)
    return landing


def new_model_folder(spark: SparkSession) -> ModelFolder:
    """Create an empty model registry in a scratch folder."""
    return ModelFolder(spark, scratch_folder(spark, "model"))


def new_run_log(spark: SparkSession) -> RunLog:
    """Create an empty run log in a scratch folder."""
    return RunLog(spark, scratch_folder(spark, "runs"))


def open_run_log(spark: SparkSession, folder: str) -> RunLog:
    """Create a run log populated with the archive's runs and metrics."""
    run_log = new_run_log(spark)
    run_log.restore(
        read_table(spark, folder, "train_runs"),
        read_table(spark, folder, "run_metrics"),
    )
    return run_log


def load_saved_model(spark: SparkSession, folder: str) -> OutcomeModel:
    """Load the archive's saved model, including its scaler."""
    return OutcomeModel.from_tensors(read_table(spark, folder, "model_tensors"))
