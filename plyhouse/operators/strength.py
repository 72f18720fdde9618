"""Estimate player strengths from all results using a Bradley-Terry model with a standard normal prior.

The model is fitted with L-BFGS, running one Spark query over the player pairs per iteration. The optimizer's vectors
are stored as columns of a player table that is joined to the pairs. This works because L-BFGS only needs their dot
products (Chen, Wang and Zhou, NIPS 2014), which are collected as observed metrics while each iterate is written.

The pairs are shuffled only once. Players are hashed into *buckets*, and the pairs between two buckets form a *cell*,
a partition processed by one task. Each iteration replicates a player's parameter only to the few cells that contain
that player's pairs.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

from plyhouse.errors import NotConvergedError
from plyhouse.functions.measures import ELO_SCALE
from plyhouse.operators.elo import START_RATING
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import (
    configured,
    materialize,
    materialize_with_metrics,
    parallelism,
    temporary_table,
)

_ELO_PER_UNIT = ELO_SCALE / math.log(10)

# Number of steps kept in the L-BFGS history.
_HISTORY_SIZE = 6

# Relative floating-point error allowed for sums of many doubles: the objective and a hot key's gradient.
_EPSILON = 1e-12

_PAIRS_PER_CELL = 2_000_000

# Allow tables co-partitioned by cell to be joined on (cell, player) without a shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class _SearchDirection(NamedTuple):
    """Coefficients of the step ``(on_gradient * gradient + on_changes @ changes) / curvature + on_steps @ steps``."""

    on_gradient: float
    on_changes: np.ndarray
    on_steps: np.ndarray


class _Iterate(NamedTuple):
    """The optimizer state and observed metrics for one iterate.

    For each player, ``vectors`` holds the parameter ``t``, its ``gradient`` and ``curvature``, and the history of
    ``steps`` and corresponding gradient ``changes``, oldest first. The dot product matrices have one row per history
    entry and one column for the gradient and each change: ``step_dots`` holds their products with the steps, and
    ``change_dots`` their products with the changes divided by the curvature. Closing ``files`` deletes the table.
    """

    vectors: DataFrame
    files: ExitStack
    objective: float
    largest_gradient: float
    step_dots: np.ndarray
    change_dots: np.ndarray

    def direction(self, length: float) -> _SearchDirection:
        """Return the L-BFGS step scaled by ``length``, using the compact form of Byrd, Nocedal and Schnabel (1994)."""
        if not len(self.step_dots):
            return _SearchDirection(-length / 2, np.zeros(0), np.zeros(0))
        secants = np.triu(self.step_dots[:, 1:])
        scale = secants[-1, -1] / self.change_dots[-1, -1]
        change_coeffs = np.linalg.solve(secants, self.step_dots[:, 0])
        residual = self.change_dots[:, 1:] @ change_coeffs - self.change_dots[:, 0]
        step_coeffs = np.linalg.solve(
            secants.T, np.diag(secants) * change_coeffs + scale * residual
        )
        return _SearchDirection(
            -length * scale, length * scale * change_coeffs, -length * step_coeffs
        )


def fit_strengths(
    matchups: DataFrame, tolerance: float = 0.001, max_iterations: int = 2000
) -> DataFrame:
    """Return ``player, games, strength``, with each strength in Elo points and within ``tolerance`` of the optimum.

    The prior keeps an unbeaten player's strength finite. It also makes the maximum absolute gradient a bound on
    every parameter's distance from the optimum, which is used as the convergence criterion.
    """
    directed_pairs, row_count = materialize_with_metrics(matchups, count("*"))
    game_counts = directed_pairs.groupBy("player").agg(F.expr("sum(games) AS games"))
    players = materialize(
        game_counts.withColumn("number", monotonically_increasing_id())
    )
    hot, ids = HotKeys.find(directed_pairs, "player", row_count), players.select(
        "player", "number"
    )
    pairs = hot.join(directed_pairs.filter("player < opponent"), ids, "player")
    pairs = hot.join(pairs, ids.toDF("opponent", "other"), "opponent")
    pairs = materialize(
        pairs.selectExpr("number AS player", "other AS opponent", "games", "score")
    )
    hot = HotKeys(
        tuple(
            row.number for row in ids.filter(col("player").isin(*hot.values)).collect()
        ),
        hot.salts,
    )

    with ExitStack() as cleanup:
        cleanup.enter_context(configured(pairs.sparkSession, _COPARTITIONED_JOIN_CONF))
        optimizer = _Optimizer(pairs, row_count // 2, hot, cleanup)
        current, length = (
            optimizer.start(players.selectExpr("number AS player", "games")),
            1.0,
        )
        for _ in range(max_iterations):
            if current.largest_gradient * _ELO_PER_UNIT <= tolerance:
                fitted = players.join(
                    current.vectors.selectExpr("player AS number", "t"), "number"
                )
                strength = START_RATING + col("t") * _ELO_PER_UNIT
                return materialize(
                    fitted.select("player", "games", strength.alias("strength"))
                )
            trial = optimizer.advance(current, current.direction(length))
            if trial.objective <= current.objective * (1 + _EPSILON):
                current.files.close()
                current, length = trial, 1.0
            else:
                trial.files.close()
                length /= 3
    raise NotConvergedError(
        f"The strengths did not converge in {max_iterations} iterations."
    )


class _Optimizer:
    """Computes L-BFGS iterates over pairs of player IDs. Closing ``cleanup`` releases any remaining resources.

    The pairs are partitioned by cell once. If an executor is lost, its partitions are recomputed from the materialized
    pairs table. The step and gradient change history only determines the search direction, so it is stored in single
    precision; parameters and gradients use double precision.
    """

    def __init__(
        self, pairs: DataFrame, pair_count: int, hot: HotKeys, cleanup: ExitStack
    ):
        buckets = math.ceil(
            math.sqrt(
                2 * max(pair_count / _PAIRS_PER_CELL, parallelism(pairs.sparkSession))
            )
        )
        self._cells = buckets * (buckets + 1) // 2
        self._cleanup = cleanup
        self._pairs = (
            pairs.withColumn("cell", _cell(buckets, hot))
            .repartitionById(self._cells, "cell")
            .persist()
        )
        cleanup.callback(self._pairs.unpersist)

    def start(self, players: DataFrame) -> _Iterate:
        cells = self._pairs.selectExpr("cell", "stack(2, player, opponent) AS player")
        params = players.join(
            cells.groupBy("player").agg(
                F.expr("sort_array(collect_set(cell)) AS cells")
            ),
            "player",
        )
        empty_history = "CAST(array() AS array<float>)"
        return self._iterate(
            materialize(params).selectExpr("*", "0D AS t"),
            0,
            empty_history,
            empty_history,
        )

    def advance(self, start: _Iterate, direction: _SearchDirection) -> _Iterate:
        def format_terms(column: str, weights: np.ndarray) -> str:
            return "".join(
                f" + {weight:.17e} * {column}[{index}]"
                for index, weight in enumerate(weights)
            )

        numerator = f"{direction.on_gradient:.17e} * gradient{format_terms('changes', direction.on_changes)}"
        step = f"({numerator}) / curvature{format_terms('steps', direction.on_steps)} AS step"
        updated_params = start.vectors.selectExpr("*", step).selectExpr(
            "player",
            "games",
            "cells",
            "t + step AS t",
            "step",
            "steps",
            "changes",
            "gradient AS old_gradient",
        )
        n_history = min(len(start.step_dots) + 1, _HISTORY_SIZE)
        steps = f"slice(array_append(steps, float(step)), -{n_history}, {n_history})"
        changes = f"slice(array_append(changes, float(gradient - old_gradient)), -{n_history}, {n_history})"
        return self._iterate(updated_params, n_history, steps, changes)

    def _iterate(
        self, params: DataFrame, n_history: int, steps: str, changes: str
    ) -> _Iterate:
        """Evaluate the objective and its derivatives at ``params`` and write the iterate to a temporary table.

        ``steps`` and ``changes`` are SQL expressions for the history arrays, each with ``n_history`` entries.
        """
        history = f"{steps} AS steps", f"{changes} AS changes"
        vectors = self._derivatives(params).selectExpr(
            "player", "games", "cells", "t", "gradient", "curvature", "cost", *history
        )
        columns = [
            "gradient",
            *(f"double(changes[{index}])" for index in range(n_history)),
        ]
        rows = [
            expr.format(index)
            for expr in ("steps[{}]", "changes[{}] / curvature")
            for index in range(n_history)
        ]
        dots = (f"sum({row} * {column})" for row in rows for column in columns)
        aggregates = ", ".join(
            [
                "nvl(sum(cost), 0)",
                f"nvl(max(abs(gradient) - games * {_EPSILON:e}), 0)",
                *dots,
            ]
        )
        observation = Observation()
        files = self._cleanup.enter_context(ExitStack())
        observed = vectors.observe(observation, F.expr(f"array({aggregates}) AS sums"))
        table = files.enter_context(temporary_table(observed.drop("cost")))
        objective, max_gradient, *products = observation.get["sums"]
        return _Iterate(
            table,
            files,
            objective,
            max_gradient,
            *np.reshape(products, (2, n_history, n_history + 1)),
        )

    def _derivatives(self, params: DataFrame) -> DataFrame:
        cell_params = params.selectExpr(
            "explode(cells) AS cell", "player", "t"
        ).repartitionById(self._cells, "cell")
        terms = (
            self._pairs.join(cell_params.hint("shuffle_hash"), ["cell", "player"])
            .join(
                cell_params.toDF("cell", "opponent", "u").hint("shuffle_hash"),
                ["cell", "opponent"],
            )
            .selectExpr("*", "t - u AS lead", "1 / (1 + exp(u - t)) AS p")
            .selectExpr(
                "stack(2, player, games * p - score, opponent, score - games * p) AS (player, excess)",
                "games * p * (1 - p) AS variance",
                "(games * (greatest(lead, 0) + log1p(exp(-abs(lead)))) - score * lead) / 2 AS loss",
            )
        )
        totals = terms.groupBy("player").sum(*terms.columns[1:]).toDF(*terms.columns)
        totals = totals.join(params.hint("merge"), "player")
        return totals.selectExpr(
            "*",
            "excess + t AS gradient",
            "variance + 1 AS curvature",
            "loss + t * t / 2 AS cost",
        )


def _cell(buckets: int, hot: HotKeys) -> Column:
    """Return a pair's cell ID. Hot keys are salted with the other player's ID to spread their pairs across cells."""

    def get_bucket(key: str, salt: str) -> Column:
        return pmod(
            when(col(key).isin(*hot.values), F.hash(key, salt)).otherwise(F.hash(key)),
            lit(buckets),
        )

    bucket_ids = get_bucket("player", "opponent"), get_bucket("opponent", "player")
    high = greatest(*bucket_ids)
    low = least(*bucket_ids)
    return (high * (high + 1) / 2 + low).cast("int")
