"""Predict outcome probabilities for stored games and raw user requests."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from plyhouse.functions import codecs
from plyhouse.ml.model import OutcomeModel, Predictor, apply_to_inputs
from plyhouse.runtime import parallelism
from plyhouse.sources.archive import GAME_KEY

PROBABILITY_COLUMNS = ("p_black", "p_draw", "p_white")


def _probabilities() -> list[Column]:
    return [
        expr(f"exp(log_p[{result}]) AS {name}")
        for result, name in enumerate(PROBABILITY_COLUMNS)
    ]


def score_games(
    games: DataFrame, model: OutcomeModel, keep: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return the ``keep`` columns and the three outcome probabilities for every clean game."""
    return model.transform(games).select(*keep, *_probabilities())


def encode_requests(requests: DataFrame) -> DataFrame:
    """Encode ``eco`` and ``time_control``, and record each request's first validation failure in ``error``."""
    seconds = codecs.encode_time_control(col("time_control")).try_cast("int")
    error_expr = """CASE WHEN eco IS NULL THEN 'bad_eco'
        WHEN time_control IS NULL OR time_control < 0 THEN 'bad_time_control'
        WHEN white_elo IS NULL OR black_elo IS NULL THEN 'bad_rating' END AS error"""
    encoded_df = requests.withColumns(
        {"eco": codecs.encode_eco(col("eco")), "time_control": seconds}
    )
    return encoded_df.selectExpr("*", error_expr)


def score_requests(
    requests: DataFrame, model: OutcomeModel, keep: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``error`` and the outcome probabilities, which are null for invalid requests.

    Retries are exact copies of the original row and are deduplicated before scoring.
    """
    return model.score(encode_requests(requests.distinct())).select(
        *keep, "error", *_probabilities()
    )


def score_and_compare(
    requests: DataFrame,
    model: OutcomeModel,
    other_model: OutcomeModel,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Score like ``score_requests``, adding ``agrees``: whether ``other_model`` matches within ``tolerance``."""
    diffs = (
        expr(f"abs(exp(log_p[{result}]) - exp(other[{result}]))")
        for result in codecs.OUTCOMES
    )
    scored_df = other_model.score(
        model.score(encode_requests(requests.distinct())), "other"
    )
    return scored_df.select(
        "request_id",
        "error",
        *_probabilities(),
        (greatest(*diffs) <= tolerance).alias("agrees"),
    )


def recommend_openings(
    requests: DataFrame, model: OutcomeModel, candidates: Sequence[int], top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` opening codes by White's expected score per request with valid ratings and time control.

    Candidates are evaluated inside the scoring batch, which avoids a cross join and a shuffle for
    ranking. The model's only embedded input must be the opening code.
    """
    codes = np.array(sorted(candidates), np.int64)
    k = min(top_k, len(codes))
    predictor_factory = model.scorer.predictor()

    def build_ranker() -> Predictor:
        predict = predictor_factory()

        def rank_candidates(numeric: np.ndarray, _: np.ndarray) -> np.ndarray:
            unique_rows, inverse = np.unique(numeric, axis=0, return_inverse=True)
            scores = np.empty((len(unique_rows), len(codes)))
            for column, code in enumerate(codes):
                probabilities = np.exp(
                    predict(unique_rows, np.full((len(unique_rows), 1), code))
                )
                scores[:, column] = (
                    probabilities[:, codecs.WHITE_WINS]
                    + probabilities[:, codecs.DRAW] / 2
                )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            return np.hstack(
                [codes[top_indices], np.take_along_axis(scores, top_indices, axis=1)]
            )[inverse]

        return rank_candidates

    # Scoring is CPU-heavy, so repartition across all cores; Spark would coalesce this small shuffle into one task.
    repartitioned_df = requests.distinct().repartition(
        parallelism(requests.sparkSession), "request_id"
    )
    scaled_df = model.scale(encode_requests(repartitioned_df).withColumn("eco", lit(0)))
    ranked_df = scaled_df.select(
        "request_id", apply_to_inputs(model.inputs, build_ranker, 2 * k).alias("best")
    )
    return ranked_df.selectExpr(
        "*", f"posexplode(slice(best, 1, {k})) AS (index, code)"
    ).select(
        "request_id",
        expr("index + 1 AS place"),
        codecs.decode_eco(expr("int(code)")).alias("eco"),
        expr(f"best[{k} + index] AS expected_score"),
    )
