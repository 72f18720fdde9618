"""A three-class logistic regression on the scaled numeric inputs, used as the baseline for the network.

With only twelve coefficients, tasks can aggregate the full Hessian. Newton's method then converges in about
six passes over the games, whereas MLlib's L-BFGS needs ten times as many because the two ratings are highly correlated.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plyhouse.errors import NotConvergedError
from plyhouse.functions.codecs import OUTCOMES
from plyhouse.ml.inputs import STANDARD_INPUTS, CleanGames
from plyhouse.ml.network import log_softmax
from plyhouse.ml.pipeline import build_input_scaler
from plyhouse.ml.scaler import ScalerModel
from plyhouse.operators.sums import NamedArrays, sum_over_tasks
from plyhouse.runtime import literal_table

_SCHEMA = """result smallint, games bigint, intercept double, w_white double, w_black double, w_time double,
    objective double"""


class _NewtonState(NamedTuple):
    """One solver iterate: the coefficients (one row per result), their objective value and the next Newton step."""

    coefficients: np.ndarray
    objective: float
    step: np.ndarray


def fit_logistic(
    games_df: DataFrame,
    l2_penalty: float = 0.0005,
    tolerance: float = 1e-6,
    max_passes: int = 100,
) -> DataFrame:
    """Fit the model and return one row of coefficients per result, or no rows if the clean games lack any result class.

    ``objective`` is the mean log loss plus ``l2_penalty`` times the sum of squared weights. The intercepts sum to 0.
    """
    clean_df = CleanGames().transform(games_df)
    scaled_cols = STANDARD_INPUTS.scaled_columns
    scalers_by_result = build_input_scaler().fit_each(clean_df, "result")
    if len(scalers_by_result) < len(OUTCOMES):
        return literal_table(games_df.sparkSession, [], _SCHEMA)
    train_df = (
        ScalerModel.merged(scalers_by_result.values())
        .transform(clean_df)
        .select("result", *scaled_cols)
    )
    counts = [scalers_by_result[result].games for result in OUTCOMES]

    initial_coefs = np.column_stack(
        [
            np.log(counts) - np.log(counts).mean(),
            np.zeros((len(OUTCOMES), len(scaled_cols))),
        ]
    )
    state, step_size = (
        _compute_newton_state(train_df, sum(counts), initial_coefs, l2_penalty),
        1.0,
    )
    for _ in range(max_passes):
        if np.abs(state.step).max() <= tolerance:
            rows = (
                (result, counts[result], *state.coefficients[result], state.objective)
                for result in OUTCOMES
            )
            return literal_table(games_df.sparkSession, rows, _SCHEMA)
        trial = _compute_newton_state(
            train_df,
            sum(counts),
            state.coefficients + step_size * state.step,
            l2_penalty,
        )
        state, step_size = (
            (trial, 1.0)
            if trial.objective <= state.objective + 1e-12
            else (state, step_size / 2)
        )
    raise NotConvergedError(
        f"The logistic model did not converge in {max_passes} passes."
    )


def _compute_newton_state(
    df: DataFrame, num_games: int, coefficients: np.ndarray, l2_penalty: float
) -> _NewtonState:
    def compute_loss_and_derivatives(batches: Iterator[pa.RecordBatch]) -> NamedArrays:
        for batch in batches:
            labels, *features = (column.to_numpy() for column in batch.columns)
            inputs, one_hot = (
                np.column_stack([np.ones(len(batch)), *features]),
                np.eye(len(OUTCOMES))[labels],
            )
            log_p = log_softmax(inputs @ coefficients.T)
            weighted = np.hstack(
                [inputs * probability[:, None] for probability in np.exp(log_p).T]
            )
            block_diag_mask = np.kron(
                np.eye(len(OUTCOMES)), np.ones((inputs.shape[1],) * 2)
            )
            yield "loss", -np.sum(one_hot * log_p)
            yield "gradient", (np.exp(log_p) - one_hot).T @ inputs
            yield "hessian", block_diag_mask * np.tile(
                weighted.T @ inputs, len(OUTCOMES)
            ) - weighted.T @ weighted

    sums = sum_over_tasks(df, compute_loss_and_derivatives)
    flat_coefs = coefficients.ravel()
    is_weight = np.arange(coefficients.size) % coefficients.shape[1] > 0
    gradient = (
        sums["gradient"].ravel() / num_games + 2 * l2_penalty * is_weight * flat_coefs
    )
    # The loss is invariant to a common shift of the intercepts; the last term constrains it so their sum stays 0.
    hessian = (
        sums["hessian"] / num_games
        + np.diag(2 * l2_penalty * is_weight)
        + np.outer(~is_weight, ~is_weight)
    )
    objective = sums["loss"] / num_games + l2_penalty * np.sum(
        flat_coefs[is_weight] ** 2
    )
    return _NewtonState(
        coefficients,
        float(objective),
        -np.linalg.solve(hessian, gradient).reshape(coefficients.shape),
    )
