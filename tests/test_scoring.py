"""Tests comparing predictions and model reports with a reference forward pass in NumPy."""

import numpy as np
import onnxruntime
import pytest

from plyhouse.errors import ModelError
from plyhouse.ml import model as models
from plyhouse.plans import scoring as jobs
from plyhouse.plans import streams
from plyhouse.sources.archive import read_table
from tests import brute_force
from tests.support import assert_same_rows, read_table_rows


class ReferencePredictions:
    """An archive's clean games, with reference predictions from its saved tensor model and its ONNX model."""

    def __init__(self, folder):
        self.folder = folder
        self.games = brute_force.read_clean_games(folder)
        self.tensors = brute_force.load_tensors(folder)
        self.results = np.array([game["result"] for game in self.games], int)
        self.leads = np.array(
            [game["white_elo"] - game["black_elo"] for game in self.games]
        )
        self.speeds = np.array(
            [brute_force.classify_speed(game["time_control"]) for game in self.games],
            object,
        )
        self.saved = brute_force.predict_probabilities(self.tensors, self.games)

    def supplied(self):
        (model_file,) = read_table_rows(self.folder, "model_files")
        scaled = (
            brute_force.build_numeric_features(self.games) - model_file["scaler_mean"]
        ) / model_file["scaler_scale"]
        eco_codes = np.array([game["eco"] for game in self.games], np.int64).reshape(
            -1, 1
        )
        session = onnxruntime.InferenceSession(model_file["payload"])
        return brute_force.softmax(
            session.run(
                None, {"numeric": scaled.astype(np.float32), "embeddings": eco_codes}
            )[0]
        )

    def losses(self, probs):
        return -np.log(probs[np.arange(len(probs)), self.results])


@pytest.fixture(scope="module")
def forecasts(archive):
    return ReferencePredictions(archive)


def encode_requests(folder):
    for row in {
        row["request_id"]: row for row in read_table_rows(folder, "predict_requests")
    }.values():
        eco = brute_force.parse_eco_code(row["eco"])
        seconds = brute_force.null_on_overflow(
            brute_force.parse_time_control(row["time_control"]), 32
        )
        error_flags = {
            "bad_eco": eco is None,
            "bad_time_control": seconds is None or seconds < 0,
            "bad_rating": None in (row["white_elo"], row["black_elo"]),
        }
        yield {**row, "eco": eco, "time_control": seconds}, [
            name for name, failed in error_flags.items() if failed
        ]


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (jobs.outcome_predict, ["request_id"]),
        (streams.stream_outcome_predict, ["request_id", "requested_at"]),
    ],
)
def test_prediction_requests(spark, archive, forecasts, job, keys):
    expected = []
    for request, errors in encode_requests(archive):
        probs = (
            [None] * 3
            if errors
            else map(
                float,
                brute_force.predict_probabilities(forecasts.tensors, [request])[0],
            )
        )
        expected.append(
            (*map(request.get, keys), errors[0] if errors else None, *probs)
        )
    assert_same_rows(job(spark, archive), expected)


def test_opening_recommendations(spark, archive, forecasts):
    eco_codes = [
        game["eco"]
        for game in read_table_rows(archive, "games")
        if game["eco"] in range(500)
    ]
    candidates = sorted(
        set(eco_codes), key=lambda code: (-eco_codes.count(code), code)
    )[:20]
    expected = []
    for request, errors in encode_requests(archive):
        if set(errors) <= {"bad_eco"}:
            probs = brute_force.predict_probabilities(
                forecasts.tensors, [{**request, "eco": code} for code in candidates]
            )
            ranked = sorted(zip(map(float, -probs[:, 2] - probs[:, 1] / 2), candidates))
            for rank, (neg_score, code) in enumerate(ranked[:3], 1):
                expected.append(
                    (
                        request["request_id"],
                        rank,
                        f"{'ABCDE'[code // 100]}{code % 100:02d}",
                        -neg_score,
                    )
                )
    assert_same_rows(jobs.opening_recommendation(spark, archive), expected)


def test_batch_scoring(spark, archive, forecasts):
    for job, probs, tolerance in (
        (jobs.outcome_score, forecasts.saved, 1e-9),
        (jobs.outcome_score_onnx, forecasts.supplied(), 1e-5),
    ):
        expected = [
            (game["id"], *map(float, row)) for game, row in zip(forecasts.games, probs)
        ]
        assert_same_rows(job(spark, archive), expected, tolerance)


def test_evaluation_metrics_by_speed(spark, archive, forecasts):
    speed_masks = {speed: forecasts.speeds == speed for speed in set(forecasts.speeds)}
    expected = []
    for speed, mask in (speed_masks and {**speed_masks, "All": slice(None)}).items():
        labels = forecasts.results[mask]
        predictions = (
            forecasts.saved[mask].argmax(axis=1),
            np.bincount(labels).argmax(),
            np.where(forecasts.leads[mask] < 0, 0, 2),
        )
        loss = float(forecasts.losses(forecasts.saved)[mask].mean())
        expected.append(
            (
                speed,
                len(labels),
                loss,
                *(float(np.mean(predicted == labels)) for predicted in predictions),
            )
        )
    assert_same_rows(jobs.outcome_evaluate(spark, archive), expected)


def test_confusion_matrix(spark, archive, forecasts):
    matrix = (
        np.bincount(3 * forecasts.results + forecasts.saved.argmax(axis=1), minlength=9)
        .reshape(3, 3)
        .tolist()
    )
    expected = [
        (
            result,
            sum(row),
            *row,
            sum(counts[result] for counts in matrix),
            float(forecasts.saved[:, result].sum()),
        )
        for result, row in enumerate(matrix)
    ]
    assert_same_rows(jobs.draw_prediction_bias(spark, archive), expected)


def test_calibration(spark, archive, forecasts):
    bins = brute_force.group_by_key(
        ((result, min(int(20 * p), 19)), (float(p), actual == result))
        for probs, actual in zip(forecasts.saved, forecasts.results)
        for result, p in enumerate(probs)
    )
    expected = []
    for key, values in bins.items():
        p, observed = np.transpose(values)
        expected.append(
            (*key, len(p), p.mean(), observed.mean(), np.mean((p - observed) ** 2))
        )
    assert_same_rows(jobs.prediction_calibration(spark, archive), expected)


def test_feature_ablation(spark, archive, forecasts):
    expected = []
    for feature in (
        ("none", "white_elo", "black_elo", "time_control", "eco")
        if forecasts.games
        else ()
    ):
        probs = brute_force.predict_probabilities(
            forecasts.tensors, forecasts.games, feature
        )
        mean_shift = np.abs(probs - forecasts.saved)[:, 2].mean()
        expected.append(
            (
                feature,
                len(probs),
                float(forecasts.losses(probs).mean()),
                float(mean_shift),
            )
        )
    assert_same_rows(jobs.feature_ablation(spark, archive), expected)


def test_model_comparison(spark, archive, forecasts):
    labels = np.array(
        ["< -200", "-200 to -50", "-50 to 50", "50 to 200", "> 200"], object
    )
    buckets = labels[np.digitize(forecasts.leads, [-200, -49, 51, 201])]
    onnx_probs = forecasts.supplied()
    metrics = zip(
        forecasts.losses(forecasts.saved),
        forecasts.losses(onnx_probs),
        np.abs(onnx_probs - forecasts.saved).sum(axis=1) / 2,
    )
    groups = brute_force.group_by_key(zip(zip(forecasts.speeds, buckets), metrics))
    expected = [
        (*key, len(values), *map(float, np.mean(values, axis=0)))
        for key, values in groups.items()
    ]
    assert_same_rows(jobs.model_compare(spark, archive), expected, tolerance=1e-5)


@pytest.mark.parametrize("missing", ["scaler_scale", "h2_var", "h3_gamma"])
def test_rejects_model_with_missing_tensor(spark, small, missing):
    with pytest.raises(ModelError, match=missing):
        models.OutcomeModel.from_tensors(
            read_table(spark, small, "model_tensors").filter(f"tensor <> '{missing}'")
        )


def test_rejects_missing_or_oversized_model(spark, small, monkeypatch):
    files_df = read_table(spark, small, "model_files")
    tensors_df = read_table(spark, small, "model_tensors")
    with pytest.raises(ModelError, match="other.onnx is missing"):
        models.OutcomeModel.from_onnx(files_df, "other.onnx")
    monkeypatch.setattr(models, "LARGEST_MODEL_BYTES", 1000)
    for load, df in (
        (models.OutcomeModel.from_onnx, files_df),
        (models.OutcomeModel.from_tensors, tensors_df),
    ):
        with pytest.raises(ModelError, match="a task may be sent"):
            load(df)
