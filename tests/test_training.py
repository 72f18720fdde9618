"""Tests for model training on Spark: held-out metrics, model persistence and run logging."""

import math
import random
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from plyhouse.errors import ModelError, NotEnoughGamesError
from plyhouse.ml import model, opening_models, training
from plyhouse.ml.model import OutcomeModel
from plyhouse.ml.persistence import ModelFolder
from plyhouse.ml.pipeline import OutcomePipeline
from plyhouse.ml.training import Settings
from plyhouse.operators import sums
from plyhouse.plans import streams
from plyhouse.plans import training as jobs
from plyhouse.plans.workspace import load_saved_model
from plyhouse.runtime import literal_table
from plyhouse.sources.archive import read_table
from tests import brute_force
from tests.support import make_pgn, read_table_rows, write_archive

FAST_SETTINGS = Settings(hidden=(16, 8), learning_rate=0.01, batch_size=32, epochs=3)


def train(games, config=Settings()):
    return OutcomePipeline(config).fit(games).run


def result_entropy(games):
    return -sum(
        count / len(games) * math.log(count / len(games))
        for count in Counter(g["result"] for g in games).values()
    )


def rating_baseline_accuracy(games):
    return np.mean(
        [
            game["result"] == (0 if game["white_elo"] < game["black_elo"] else 2)
            for game in games
        ]
    )


def assert_model_quality(loss, accuracy, games):
    assert loss < result_entropy(games)
    assert accuracy >= rating_baseline_accuracy(games) - 0.03


@pytest.fixture(scope="module")
def clean(medium):
    return brute_force.read_clean_games(medium)


@pytest.fixture(scope="module")
def held_out(spark, medium, clean):
    val_ids = {
        row.id
        for row in jobs.stratified_split(spark, medium)
        .filter("split = 'val'")
        .collect()
    }
    return [game for game in clean if game["id"] in val_ids]


@pytest.fixture(scope="module")
def by_dataset(medium, clean):
    names = {row["id"]: row["name"] for row in read_table_rows(medium, "datasets")}
    return dict(
        sorted(
            brute_force.group_by_key(
                (names[g["dataset_id"]], g) for g in clean if g["dataset_id"] in names
            ).items()
        )
    )


def test_training_reduces_loss_and_meets_quality_thresholds(
    spark, medium, clean, held_out
):
    epochs = jobs.outcome_train(spark, medium).collect()
    assert [row[:3] for row in epochs] == [
        (epoch, len(clean) - len(held_out), len(held_out)) for epoch in range(1, 21)
    ]
    assert epochs[-1].train_loss < epochs[0].train_loss
    assert_model_quality(epochs[-1].val_loss, epochs[-1].val_acc, held_out)


def test_hyperparameter_search_selects_lowest_validation_loss(spark, medium, held_out):
    rows = jobs.hyperparameter_search(spark, medium).collect()
    param_counts = {"[256, 128, 64]": 49315, "[64, 32]": 7139}
    assert {row[:3] for row in rows} == {
        (hidden, lr, param_counts[hidden])
        for hidden in param_counts
        for lr in ("0.001", "0.01")
    }
    (best_trial,) = (row for row in rows if row.chosen)
    assert best_trial.val_loss == min(row.val_loss for row in rows)
    assert_model_quality(best_trial.val_loss, best_trial.val_acc, held_out)


def test_balanced_training_also_predicts_draws(spark, medium, held_out):
    rows = jobs.outcome_train_balanced(spark, medium).collect()
    assert {row.result: row.val_games for row in rows} == Counter(
        game["result"] for game in held_out
    )
    assert sum(row.predicted for row in rows) == len(held_out)
    assert [3 * row.class_weight * row.train_games for row in rows] == pytest.approx(
        [sum(row[1] for row in rows)] * 3
    )
    assert min(row.recall for row in rows) >= 0.2
    assert np.mean([row.recall for row in rows]) >= 0.4


def test_reloaded_model_predictions_match_trained_model(spark, medium):
    requests = read_table(spark, medium, "predict_requests").distinct()
    predictions = (
        jobs.model_roundtrip(spark, medium).join(requests, "request_id").collect()
    )
    assert len(predictions) == requests.count()
    assert {(row.error is None, row.same_as_trained) for row in predictions} == {
        (True, True),
        (False, None),
    }
    for sign in (1, -1):
        favoured = [
            row
            for row in predictions
            if not row.error and sign * (row.white_elo - row.black_elo) > 200
        ]
        assert np.mean([sign * (row.p_white - row.p_black) for row in favoured]) >= 0.2


def test_backtest_evaluates_on_later_months(spark, medium, by_dataset):
    test_datasets = {
        name: games
        for name, games in by_dataset.items()
        if name >= "standard_rated_2023-10"
    }
    n_train = sum(
        len(games) for name, games in by_dataset.items() if name not in test_datasets
    )
    rows = sorted(jobs.outcome_backtest(spark, medium).collect())
    assert [row[:4] for row in rows] == [
        (name, n_train, len(games), rating_baseline_accuracy(games))
        for name, games in test_datasets.items()
    ]
    loss, accuracy = np.average(
        [row[4:] for row in rows], axis=0, weights=[row.games for row in rows]
    )
    assert_model_quality(loss, accuracy, sum(test_datasets.values(), []))


def test_streaming_training_learns_incrementally_by_month(spark, medium, by_dataset):
    rows = streams.stream_outcome_train(spark, medium).collect()
    sizes = [len(games) for games in by_dataset.values()]
    assert [row[:3] for row in rows] == [
        (name, sizes[i], sum(sizes[:i])) for i, name in enumerate(by_dataset)
    ]
    assert [row.log_loss is None for row in rows] == [True] + [False] * (len(rows) - 1)
    post_warmup = [row for row in rows if row.games_before >= 20_000]
    accuracy = np.average(
        [row.accuracy for row in post_warmup],
        weights=[row.games for row in post_warmup],
    )
    assert (
        accuracy
        >= rating_baseline_accuracy(
            [g for row in post_warmup for g in by_dataset[row.dataset]]
        )
        - 0.04
    )


def test_custom_feature_network_trains_on_multiple_shards(spark, large, monkeypatch):
    saved_models = []
    monkeypatch.setattr(
        jobs, "new_model_folder", lambda _: SimpleNamespace(save=saved_models.append)
    )
    (row,), data = (
        jobs.custom_feature_train(spark, large).collect(),
        saved_models[0].run.data,
    )
    assert (row.input_width, row.parameters) == (15, 50435)
    assert row.n_train + row.n_val + row.dropped == len(
        read_table_rows(large, "game_tags")
    )
    assert row.n_val == math.ceil((row.n_train + row.n_val) / 10)
    assert row.n_train > Settings().layout[0]
    assert_model_quality(
        row.val_loss, row.val_acc, data.clean.filter(data.validation.is_drawn).collect()
    )


def test_standard_network_trains_on_multiple_shards(spark, large):
    run = train(read_table(spark, large, "games"))
    data, last_epoch = run.data, run.history[-1]
    assert data.n_train > 4 * Settings().layout[0]
    assert_model_quality(
        last_epoch.val_loss,
        last_epoch.val_acc,
        data.clean.filter(data.validation.is_drawn).collect(),
    )


def test_oversized_model_is_rejected_on_save_and_load(
    spark, small, tmp_path, monkeypatch
):
    saved_model = load_saved_model(spark, small)
    monkeypatch.setattr(model, "LARGEST_MODEL_BYTES", 100_000)
    for operation in (
        lambda: ModelFolder(spark, tmp_path).save(saved_model),
        lambda: load_saved_model(spark, small),
    ):
        with pytest.raises(ModelError, match="exceeds"):
            operation()


def test_training_run_is_appended_to_log(spark, awkward):
    (row,) = jobs.training_runs(spark, awkward).collect()
    assert row[1:6] == (20, 2048, 0.001, "[256, 128, 64]", 0.2)
    assert (row.metric_rows, row.runs_logged) == (
        80,
        len(read_table_rows(awkward, "train_runs")) + 1,
    )
    assert row.dataset_summary.split("; ")[:4] == [
        "standard_rated_2024-11 (9 games, ingested 2026-03-08)",
        "standard_rated_2024-03 (5 games, ingested None)",
        "standard_rated_2024-02 (0 games, ingested 2026-03-08)",
        "standard_rated_2024-01 (None games, ingested 2026-03-08)",
    ]


def test_training_requires_at_least_100_clean_games(spark, tmp_path):
    game = dict(
        dataset_id=1, result=2, white_elo=1500, black_elo=1500, eco=0, time_control=61
    )
    games = read_table(
        spark,
        write_archive(
            tmp_path, games=[{**game, "id": i, "eco": i - 1} for i in range(101)]
        ),
        "games",
    )
    with pytest.raises(NotEnoughGamesError, match="there are 99"):
        train(games.filter("id < 100"))
    fitted = OutcomePipeline(FAST_SETTINGS, epochs=1).fit(games)
    assert (fitted.run.data.n_train, fitted.run.data.n_val) == (90, 10)
    assert fitted.scale(games).select(
        fitted.inputs.scaled_columns
    ).distinct().collect() == [(0, 0, 0)]


def test_validation_data_does_not_affect_weights(spark, small):
    games = read_table(spark, small, "games")
    baseline_run = train(games, FAST_SETTINGS)
    is_held_out = (
        baseline_run.data.validation.is_drawn & baseline_run.data.inputs.is_clean()
    )
    perturbed_run = train(
        games.withColumn("eco", when(is_held_out, 7).otherwise(col("eco"))),
        FAST_SETTINGS,
    )
    np.testing.assert_equal(baseline_run.network.tensors, perturbed_run.network.tensors)
    assert baseline_run.history[-1].val_loss != perturbed_run.history[-1].val_loss


def test_logistic_baseline_minimises_regularised_loss(spark, archive):
    games = brute_force.read_clean_games(archive)
    rows = sorted(jobs.outcome_logistic_baseline(spark, archive).collect())
    assert [row[:2] for row in rows] == sorted(
        Counter(game["result"] for game in games).items()
    )
    if not games:
        return
    features = brute_force.build_numeric_features(games)
    labels = np.eye(3)[[game["result"] for game in games]]
    design_matrix = np.column_stack(
        [
            np.ones(len(features)),
            (features - features.mean(axis=0)) / features.std(axis=0),
        ]
    )
    coefs = np.array([row[2:6] for row in rows])
    probs = brute_force.softmax(design_matrix @ coefs.T)
    penalised_coefs = coefs * [0, 1, 1, 1]
    assert (
        np.abs(
            (probs - labels).T @ design_matrix / len(games) + 0.001 * penalised_coefs
        ).max()
        < 1e-6
    )
    assert coefs[:, 0].sum() == pytest.approx(0, abs=1e-9)
    assert rows[0].objective == pytest.approx(
        -np.log(probs[labels == 1]).mean() + 0.0005 * (penalised_coefs**2).sum(),
        abs=1e-10,
    )


@pytest.mark.parametrize("name", ["moves", "board", "hybrid"])
def test_opening_models_learn_synthetic_signal(spark, name):
    # Synthetic games with equal ratings and no captures, in which the side that pushes its f-pawn loses.
    openings = {"0-1": "f3 e5 e4 d6", "1-0": "d3 e5 e4 f6"}
    tags = dict(WhiteElo=1500, BlackElo=1500, ECO="A00", TimeControl=60)
    choice = random.Random(4).choice
    filler_moves = ["Na3 Na6 Nb1 Nb8 ", "Nc3 Nc6 Nb1 Nb8 "]
    pgns = [
        make_pgn(
            f"{openings[result]} {choice(filler_moves) * 4}{result}", Site=i, **tags
        )
        for i, result in enumerate([*openings] * 200)
    ]
    pgns += [make_pgn(moves, **tags) for moves in ("e4 1-0", "e4 e4 " * 10 + "0-1")]
    pgn_df = literal_table(
        spark, enumerate([None, "junk", *pgns]), "record_id bigint, pgn string"
    )
    _, metrics_df = opening_models.train_and_test(
        pgn_df, [name], FAST_SETTINGS, depth=12
    )
    metrics_by_split = {row.split: row for row in metrics_df.collect()}
    assert sum(row.games for row in metrics_by_split.values()) == len(pgns)
    assert metrics_by_split["test"].dropped == 2
    assert metrics_by_split["test"].accuracy > 0.95
    assert metrics_by_split["test"].log_loss < metrics_by_split["test"].prior_loss


@pytest.mark.parametrize(
    "job", [jobs.move_sequence_model, jobs.board_state_model, jobs.hybrid_outcome_model]
)
def test_opening_models_outperform_baselines_on_test_split(spark, large, job):
    test_metrics = job(spark, large).filter("split = 'test'").collect()
    assert len({row.games for row in test_metrics}) == 1
    for row in test_metrics:
        assert row.log_loss < row.prior_loss
        assert row.accuracy > row.majority_acc


def test_hybrid_model_has_lowest_loss_when_openings_are_predictive(spark, large):
    losses = dict(
        jobs.opening_model_study(spark, large)
        .filter("split = 'test'")
        .select("model", "log_loss")
        .collect()
    )
    assert min(losses, key=losses.get) == "hybrid"
