"""Distributed training by iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010).

Each shard of a stage trains its own replica of the network with mini-batch Adam, and the replicas are
averaged, weighted by row count. Tasks return only parameter vectors and a few metric totals, whose size
depends on the architecture and not on the data volume.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plyhouse.ml.blocks import Examples, read_shards
from plyhouse.ml.learner import Learner
from plyhouse.ml.network import Network
from plyhouse.operators.sums import NamedArrays, sum_over_tasks
from plyhouse.runtime import configured

# Spark partitions a scan by bytes, which leaves most cores idle behind a few stragglers, each returning a network.
# With equal file costs and no effective partition size limit, it distributes whole files evenly, one task per core.
_SINGLE_WAVE_CONF = {
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionBytes": "1024p",
}


class Score(NamedTuple):
    """Additive metrics: row count, total loss and number of correct predictions."""

    rows: float = 0.0
    loss: float = 0.0
    correct: float = 0.0

    @classmethod
    def of(cls, log_p: np.ndarray, labels: np.ndarray) -> Score:
        """Compute the metrics from predicted log probabilities and true labels."""
        loss = -log_p[np.arange(len(labels)), labels].sum(dtype=np.float64)
        return cls(
            len(labels), float(loss), int((log_p.argmax(axis=1) == labels).sum())
        )

    def __add__(self, other: Score) -> Score:
        return Score(*(left + right for left, right in zip(self, other)))

    def means(self) -> tuple[float, float]:
        """Return the mean loss and the accuracy."""
        return (
            (self.loss / self.rows, self.correct / self.rows)
            if self.rows
            else (math.nan, math.nan)
        )


@dataclass(frozen=True)
class TrainingState:
    """A model's training state: ``template`` defines the tensor shapes, and ``state`` is a ``Learner`` state vector.

    ``tested`` is a frozen network that is evaluated during the same pass.
    """

    template: Network
    state: np.ndarray | None
    learning_rate: float
    dropout: float
    batch_size: int
    class_weights: tuple[float, ...] = (1.0, 1.0, 1.0)
    learns: bool = True
    tested: Network | None = None

    @property
    def network(self) -> Network:
        """The network with its current weights."""
        return Learner(self.template, self.state).network


class PassResult(NamedTuple):
    """A model's state after a pass, its training metrics, and the evaluation metrics of its ``tested`` network."""

    trainee: TrainingState
    learning: Score = Score()
    test: Score = Score()


def run_pass(
    stages: Sequence[DataFrame],
    trainees: Sequence[TrainingState],
    seed: Sequence[int],
    test_all: bool = False,
) -> list[PassResult]:
    """Train the models for one pass over the stages' training rows, with one Spark job per stage.

    Evaluation uses the held-out rows, or the training rows if ``test_all`` is set.
    """
    results = [PassResult(model) for model in trainees]
    for stage_index, stage_df in enumerate(stages):
        train_partition = partial(
            _train_on_shards,
            [result.trainee for result in results],
            (*seed, stage_index),
            test_all,
        )
        with configured(stage_df.sparkSession, _SINGLE_WAVE_CONF):
            sums = sum_over_tasks(stage_df, train_partition)
        for index, (model, train_total, test_total) in enumerate(results):
            train_score, test_score = (
                Score(*map(float, sums.get(f"{phase} {index}", ())))
                for phase in ("learning", "test")
            )
            if train_score.rows:
                model = replace(
                    model,
                    state=(sums[f"state {index}"] / train_score.rows).astype(
                        np.float32
                    ),
                )
            results[index] = PassResult(
                model, train_total + train_score, test_total + test_score
            )
    return results


def _train_on_shards(
    trainees: Sequence[TrainingState],
    seed: Sequence[int],
    test_all: bool,
    batches: Iterator[pa.RecordBatch],
) -> NamedArrays:
    """Yield the test metrics, training metrics and row-count-weighted state for each shard and model.

    Each model has one learner that is reset for every shard, so its work buffers are allocated once per task.
    """
    learners = [Learner(model.template, model.state) for model in trainees]
    initial_states = [learner.state.copy() for learner in learners]
    for shard in read_shards(batches):
        test_examples = shard.training if test_all else shard.held_out
        for index, (model, learner, initial_state) in enumerate(
            zip(trainees, learners, initial_states)
        ):
            if model.tested and test_examples:
                log_p = model.tested.log_probabilities(
                    test_examples.numeric, test_examples.codes
                )
                yield f"test {index}", np.array(Score.of(log_p, test_examples.labels))
            if model.learns and shard.training:
                learner.state[...] = initial_state
                score = _learn(
                    learner,
                    model,
                    shard.training,
                    np.random.default_rng([*seed, shard.number]),
                )
                yield f"learning {index}", np.array(score)
                # Sum in double precision so that the order of aggregation does not affect the weights.
                yield f"state {index}", learner.state.astype(np.float64) * score.rows


def _learn(
    learner: Learner, model: TrainingState, examples: Examples, rng: np.random.Generator
) -> Score:
    """Train for one pass over shuffled mini-batches.

    A single leftover row is merged into another batch, since batch normalisation needs at least two rows.
    The partial batch runs first, so that its noisy statistics have decayed by the time the replicas are averaged.
    """
    class_weights = np.array(model.class_weights, np.float32)
    batch_size = model.batch_size
    score = Score()
    indices = rng.permutation(len(examples.labels))
    for batch_indices in np.split(
        indices, range(batch_size, len(indices) - 1, batch_size)
    )[::-1]:
        numeric, codes, labels = (
            array.take(batch_indices, axis=0) for array in examples
        )
        log_p = learner.backpropagate(
            numeric, codes, labels, class_weights[labels], model.dropout, rng
        )
        learner.update(model.learning_rate)
        score += Score.of(log_p, labels)
    return score
