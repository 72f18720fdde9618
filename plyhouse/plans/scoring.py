"""Batch inference and evaluation reports for the archive's saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plyhouse.ml import evaluation, scoring
from plyhouse.ml.model import OutcomeModel
from plyhouse.operators.openings import most_played_codes
from plyhouse.plans.workspace import load_saved_model
from plyhouse.sources.archive import read_table


def _load_supplied_model(spark: SparkSession, folder: str) -> OutcomeModel:
    return OutcomeModel.from_onnx(read_table(spark, folder, "model_files"))


def outcome_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three outcome probabilities for each prediction request, or the reason it could not be scored."""
    return scoring.score_requests(
        read_table(spark, folder, "predict_requests"), load_saved_model(spark, folder)
    )


def opening_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend White's top three openings for each requested pairing, from the twenty most played ECO codes."""
    candidates = most_played_codes(read_table(spark, folder, "games"))
    requests = read_table(spark, folder, "predict_requests")
    return scoring.recommend_openings(
        requests, load_saved_model(spark, folder), candidates
    )


def outcome_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every clean game with the saved model."""
    return scoring.score_games(
        read_table(spark, folder, "games"), load_saved_model(spark, folder), keep=["id"]
    )


def outcome_score_onnx(spark: SparkSession, folder: str) -> DataFrame:
    """Score every clean game with the supplied ONNX model."""
    return scoring.score_games(
        read_table(spark, folder, "games"),
        _load_supplied_model(spark, folder),
        keep=["id"],
    )


def outcome_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the saved model's loss and accuracy against two simple baselines, per speed and overall."""
    return evaluation.quality_by_speed(
        read_table(spark, folder, "games"), load_saved_model(spark, folder)
    )


def draw_prediction_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual and predicted class frequencies to show the model's underprediction of draws."""
    return evaluation.confusion(
        read_table(spark, folder, "games"), load_saved_model(spark, folder)
    )


def prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure calibration by comparing predicted probabilities with observed frequencies."""
    return evaluation.calibration(
        read_table(spark, folder, "games"), load_saved_model(spark, folder)
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each dataset's feature drift relative to the saved model's scaler statistics."""
    games, datasets = (
        read_table(spark, folder, name) for name in ("games", "datasets")
    )
    return evaluation.drift(games, datasets, load_saved_model(spark, folder))


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature importance by masking one feature at a time."""
    return evaluation.ablation(
        read_table(spark, folder, "games"), load_saved_model(spark, folder)
    )


def model_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved model and the supplied ONNX model on the same games."""
    games = read_table(spark, folder, "games")
    return evaluation.comparison(
        games, load_saved_model(spark, folder), _load_supplied_model(spark, folder)
    )
