"""Tests for the model's Spark ML stages: pipelines, streaming, hyperparameter tuning and persistence."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from plyhouse.errors import ModelError
from plyhouse.ml.inputs import STANDARD_INPUTS, CleanGames
from plyhouse.ml.model import NetworkModel, OutcomeModel
from plyhouse.ml.persistence import ModelFolder
from plyhouse.ml.pipeline import OutcomePipeline, build_input_scaler
from plyhouse.ml.scaler import Scaler, ScalerModel
from plyhouse.ml.training import Settings
from plyhouse.plans.workspace import load_saved_model
from plyhouse.sources.archive import SCHEMAS, read_table
from tests import brute_force
from tests.support import assert_same_rows

TINY_SETTINGS = Settings((4,), epochs=1)

SUBPROCESS_SCRIPT = """
import json, sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
scored = PipelineModel.load(sys.argv[1]).transform(spark.read.parquet(sys.argv[2]))
print(json.dumps(scored.select("id", "log_p").collect()))
"""


@pytest.fixture
def games(spark, awkward):
    return read_table(spark, awkward, "games")


def test_scaler_fits_and_persists_with_builtin_stages(games, awkward, tmp_path):
    assembler = VectorAssembler(
        inputCols=STANDARD_INPUTS.scaled_columns, outputCol="features"
    )
    Pipeline(stages=[CleanGames(), build_input_scaler(), assembler]).fit(games).save(
        str(tmp_path / "saved")
    )
    features = (
        PipelineModel.load(str(tmp_path / "saved"))
        .transform(games)
        .select("id", "features")
        .collect()
    )
    raw = brute_force.build_numeric_features(
        clean_games := brute_force.read_clean_games(awkward)
    )
    expected = zip(
        (game["id"] for game in clean_games),
        ((raw - raw.mean(axis=0)) / raw.std(axis=0)).tolist(),
    )
    assert_same_rows(
        ((game_id, vector.toArray().tolist()) for game_id, vector in features), expected
    )


def test_scaler_handles_constant_and_null_values(spark):
    df = spark.range(3).selectExpr(
        "0.1D AS constant", "nullif(id, 1) AS gappy", "double(NULL) AS absent"
    )
    scaled_df = Scaler(df.columns, df.columns).fit(df).transform(df)
    assert scaled_df.collect() == [(0, -1, None), (0, None, None), (0, 1, None)]


def test_merged_scalers_match_scaler_fitted_on_all_rows(games):
    clean_df = CleanGames().transform(games)
    merged = ScalerModel.merged(
        build_input_scaler().fit_each(clean_df, "dataset_id").values()
    )
    assert np.array(merged.moments) == pytest.approx(
        np.array(build_input_scaler().fit(clean_df).moments)
    )


def test_batch_and_streaming_transforms_match(spark, games, awkward, tmp_path):
    model = OutcomePipeline(TINY_SETTINGS).fit(games)
    stream_df = spark.readStream.schema(SCHEMAS["games"]).parquet(
        awkward, pathGlobFilter="games.parquet"
    )
    writer = model.transform(stream_df).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "scored"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scored")), model.transform(games).collect()
    )


def test_result_is_validated_only_when_column_is_present(spark, games, awkward):
    model = load_saved_model(spark, awkward)
    n_labeled, n_unlabeled = (
        model.transform(df).count() for df in (games, games.drop("result"))
    )
    assert (
        len(brute_force.read_clean_games(awkward))
        == n_labeled
        < n_unlabeled
        < model.score(games).count()
        == games.count()
    )
    with pytest.raises(ValueError, match="skip or keep"):
        CleanGames(handleInvalid="error").transform(games)


def test_saved_model_gives_same_probabilities_in_another_application(
    spark, games, awkward, tmp_path
):
    path = ModelFolder(spark, tmp_path).save(
        model := OutcomePipeline(TINY_SETTINGS).fit(games)
    )
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        path,
        f"{awkward}/games.parquet",
    ]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 0, process.stderr[-3000:]
    assert_same_rows(
        model.transform(games).select("id", "log_p"), json.loads(process.stdout)
    )


def test_failed_save_preserves_previous_version_and_allows_onnx_save(
    spark, games, awkward, tmp_path, monkeypatch
):
    registry = ModelFolder(spark, tmp_path / "models [é] 100%")
    with pytest.raises(ModelError, match="train one first"):
        registry.load(OutcomeModel)
    registry.save(load_saved_model(spark, awkward), note=b"first")
    monkeypatch.setattr(NetworkModel, "export_data", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        registry.save(load_saved_model(spark, awkward), note=b"second")
    assert (registry.version(), registry.attachment("note")) == (1, b"first")
    registry.save(
        onnx_model := OutcomeModel.from_onnx(read_table(spark, awkward, "model_files"))
    )
    assert_same_rows(
        registry.load(OutcomeModel).score(games), onnx_model.score(games).collect()
    )


def test_unfitted_pipeline_params_round_trip(spark, tmp_path):
    settings = Settings((5, 3), learning_rate=0.02, balanced=True)
    OutcomePipeline(settings, seed=7).save(str(tmp_path / "saved"))
    network = Pipeline.load(str(tmp_path / "saved")).getStages()[-1]
    assert (network.settings, network.getSeed(), network.inputs) == (
        settings,
        7,
        STANDARD_INPUTS,
    )


def test_param_maps_with_different_splits_are_fitted_separately(games):
    pipeline = OutcomePipeline(TINY_SETTINGS)
    first, second = pipeline.fit(
        games, [{pipeline.network.seed: seed} for seed in (1, 2)]
    )
    assert (
        first.run.history
        != second.run.history
        == OutcomePipeline(TINY_SETTINGS, seed=2).fit(games).run.history
    )
