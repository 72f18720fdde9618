"""Training runs of the outcome network on clean, scaled games; ``pipeline`` starts them."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plyhouse.errors import NotEnoughGamesError
from plyhouse.functions.codecs import OUTCOMES
from plyhouse.ml.blocks import laid_out
from plyhouse.ml.inputs import Inputs, sample_validation
from plyhouse.ml.mixing import TrainingState, run_pass
from plyhouse.ml.model import untrained_network
from plyhouse.ml.network import Network
from plyhouse.operators.sampling import StratifiedSample, sampling_hash
from plyhouse.sources.store import utc_now

log = logging.getLogger(__name__)

MIN_GAMES = 100


@dataclass(frozen=True)
class Settings:
    """The choices of one training run.

    ``balanced`` makes each result weigh the same in the loss. ``quiet_start`` begins from ``Network.quiet``.
    ``keep_best`` keeps the epoch with the lowest validation loss instead of the last.
    Up to ``stage_shards`` copies of the network learn side by side and are averaged after up to ``shard_batches``
    batches each. Fewer batches waste rows on copies that hardly move; with many more the copies drift apart.
    """

    hidden: tuple[int, ...] = (256, 128, 64)
    learning_rate: float = 0.001
    dropout: float = 0.2
    batch_size: int = 2048
    epochs: int = 20
    balanced: bool = False
    quiet_start: bool = False
    keep_best: bool = False
    shard_batches: int = 16
    stage_shards: int = 1024

    @property
    def layout(self) -> tuple[int, int]:
        """The rows per shard and the shards per stage."""
        return self.shard_batches * self.batch_size, self.stage_shards

    @property
    def hidden_text(self) -> str:
        """The hidden widths as the log writes them: ``[256, 128, 64]``."""
        return str(list(self.hidden))


class EpochMetrics(NamedTuple):
    """Training figures accumulate while the weights change; validation figures are taken afterwards."""

    epoch: int
    train_loss: float
    train_acc: float
    val_loss: float
    val_acc: float


@dataclass(frozen=True)
class TrainingData:
    """Clean, scaled games and their split, which several runs can share."""

    clean: DataFrame
    inputs: Inputs
    key: Sequence[str]
    seed: int
    validation: StratifiedSample

    @classmethod
    def split(
        cls,
        clean: DataFrame,
        inputs: Inputs,
        key: Sequence[str],
        seed: int,
        fewest_games: int,
    ) -> TrainingData:
        """Hold out a stratified tenth."""
        validation = sample_validation(clean, key, seed=seed)
        if (count := sum(validation.sizes.values())) < fewest_games:
            raise NotEnoughGamesError(
                f"Training needs at least {fewest_games} clean games, but there are {count}."
            )
        return cls(clean, inputs, key, seed, validation)

    @property
    def train_sizes(self) -> dict[int, int]:
        """The number of training rows of each result that has any."""
        sizes = {
            result: size - self.validation.quotas[result]
            for result, size in self.validation.sizes.items()
        }
        return {result: size for result, size in sizes.items() if size}

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return sum(self.train_sizes.values())

    @property
    def n_val(self) -> int:
        """The number of validation rows."""
        return sum(self.validation.quotas.values())

    @property
    def base_rates(self) -> list[float]:
        """Each result's share of the training rows, smoothed so that none is 0."""
        return [
            (self.train_sizes.get(result, 0) + 1) / (self.n_train + len(OUTCOMES))
            for result in OUTCOMES
        ]

    @property
    def balancing_weights(self) -> dict[int, float]:
        """Per result, the row weight that gives it a third of the training loss."""
        return {
            result: self.n_train / (len(OUTCOMES) * size)
            for result, size in self.train_sizes.items()
        }


@dataclass
class Run:
    """One setting trained on some data, with the figures of each epoch and the network that is kept."""

    data: TrainingData
    settings: Settings
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=utc_now)
    history: list[EpochMetrics] = field(default_factory=list)
    network: Network | None = None

    @property
    def kept_epoch(self) -> EpochMetrics:
        """The epoch that ``network`` is from."""
        return (
            min(self.history, key=lambda epoch: epoch.val_loss)
            if self.settings.keep_best
            else self.history[-1]
        )


def train_runs(runs: Sequence[Run], listener: Callable[[Run], None]) -> None:
    """Carry out new runs on the same data and layout. They share every job, so the rows are read as for one.

    ``listener`` gets each run before its first epoch, and then as soon as it has one more validated epoch.
    """
    data = runs[0].data
    layout = runs[0].settings.layout
    for run in runs:
        listener(run)
    held_out = data.validation.is_drawn.alias("held_out")
    keep = [expr("0L AS part"), sampling_hash(data.key, data.seed), held_out]
    rows = data.inputs.training_rows(data.clean, keep, scaled=True)
    trainees = {run.run_id: _init_training_state(data, run.settings) for run in runs}
    with laid_out(rows, {0: data.n_train}, *layout) as parts:
        training, validation = (
            [stage.filter(kind) for stage in parts[0]]
            for kind in ("NOT held_out", "held_out")
        )
        for done in range(max(run.settings.epochs for run in runs)):
            active = [run for run in runs if done < run.settings.epochs]
            learned = run_pass(
                training, [trainees[run.run_id] for run in active], (data.seed, done)
            )
            examinees = [
                replace(item, state=None, learns=False, tested=item.network)
                for item, *_ in learned
            ]
            for run, learning, exam in zip(
                active, learned, run_pass(validation, examinees, ())
            ):
                trainees[run.run_id] = learning.trainee
                run.history.append(
                    EpochMetrics(
                        done + 1, *learning.learning.means(), *exam.test.means()
                    )
                )
                if run.kept_epoch is run.history[-1]:
                    run.network = exam.trainee.tested
                log.info("Run %s: %s", run.run_id, run.history[-1])
                listener(run)


def _init_training_state(data: TrainingData, settings: Settings) -> TrainingState:
    network = untrained_network(data.inputs, settings.hidden, data.seed)
    if settings.quiet_start:
        network = network.quiet(data.base_rates)
    weights = data.balancing_weights if settings.balanced else {}
    class_weights = tuple(weights.get(result, 1.0) for result in OUTCOMES)
    return TrainingState(
        network,
        None,
        settings.learning_rate,
        settings.dropout,
        settings.batch_size,
        class_weights,
    )
