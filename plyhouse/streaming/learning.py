"""Online training of the outcome network, evaluating on each new dataset before training on it."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from plyhouse.ml.blocks import laid_out
from plyhouse.ml.inputs import STANDARD_INPUTS, CleanGames, Inputs
from plyhouse.ml.mixing import TrainingState, run_pass
from plyhouse.ml.model import NetworkModel, OutcomeModel, untrained_network
from plyhouse.ml.network import Network
from plyhouse.ml.persistence import ModelFolder
from plyhouse.ml.pipeline import build_input_scaler
from plyhouse.ml.scaler import ScalerModel
from plyhouse.ml.training import Settings
from plyhouse.operators.sampling import DEFAULT_SEED, sampling_hash
from plyhouse.runtime import literal_table
from plyhouse.sources.archive import GAME_KEY, SCHEMAS
from plyhouse.sources.parts import PartedTable
from plyhouse.streaming.job import StreamingJob

_REPORT_SCHEMA = "dataset string, games bigint, games_before bigint, log_loss double, accuracy double"


class TrainingReport(NamedTuple):
    """Game counts for one training pass, with metrics measured just before it (None for the first pass)."""

    dataset: str
    games: int
    games_before: int
    log_loss: float | None = None
    accuracy: float | None = None


class _Progress(NamedTuple):
    """Training progress saved with the model.

    Batches before ``first_open_batch`` are fully processed. For datasets already trained on, so are all batches
    up to and including ``last_batch``.
    """

    first_open_batch: int = 0
    last_batch: int = -1
    lessons: tuple = ()
    moments: tuple = ()


class OnlineTraining(StreamingJob):
    """Trains on a stream of stored games with the given ``schema``. Datasets must arrive in name order.

    A dataset may span any number of batches. Its games are buffered until a later dataset starts or ``close`` is
    called. Late-arriving games are deduplicated by game key and get an additional training pass.
    ``datasets`` returns the current datasets table, like ``GameStore.datasets``; games of other datasets are ignored.
    The model in ``models`` loads like any other. The optimiser state and job progress are saved atomically with
    the model, so they stay consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        datasets: Callable[[], DataFrame],
        settings: Settings = Settings(),
        inputs: Inputs = STANDARD_INPUTS,
        seed: int = DEFAULT_SEED,
        schema: str = SCHEMAS["games"],
    ):
        super().__init__(spark, root)
        self.datasets = datasets
        self.settings = settings
        self.inputs = inputs
        self.seed = seed
        self.models = ModelFolder(spark, f"{self.root}/model")
        self._arrived = PartedTable(
            spark, f"{self.root}/arrived", f"{schema}, batch_id bigint"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Buffer the micro-batch, then train on late-arriving games and any datasets that are now complete."""
        self._arrived.write(batch_id, batch_df.withColumn("batch_id", lit(batch_id)))
        self._learn_waiting(keep_last=True)

    def close(self) -> None:
        """Train on the final dataset. Call this once it has fully arrived and the stream is stopped."""
        self._learn_waiting(keep_last=False)

    def lessons(self) -> list[TrainingReport]:
        """Return the training history in chronological order."""
        return [TrainingReport(*entry) for entry in self._progress().lessons]

    def report(self) -> DataFrame:
        """Return the training history as a DataFrame."""
        return literal_table(self.spark, self.lessons(), _REPORT_SCHEMA)

    def _progress(self) -> _Progress:
        return (
            _Progress(**json.loads(self.models.attachment("progress")))
            if self.models.version()
            else _Progress()
        )

    def _clean_games(self, batch_ids: list[int]) -> DataFrame:
        names_df = self.datasets().selectExpr("id AS dataset_id", "name AS dataset")
        return (
            CleanGames(self.inputs)
            .transform(self._arrived.read(batch_ids))
            .join(names_df, "dataset_id")
        )

    def _learn_waiting(self, keep_last: bool) -> None:
        """Train on buffered games that are ready. Processed batches are reread only to deduplicate late arrivals."""
        progress = self._progress()
        batch_ids = self._arrived.parts()
        games_df = self._clean_games(
            [
                batch_id
                for batch_id in batch_ids
                if batch_id >= progress.first_open_batch
            ]
        )
        ranges = (
            games_df.groupBy("dataset", "dataset_id")
            .agg(F.min("batch_id"), F.max("batch_id"))
            .collect()
        )
        trained = {name for name, *_ in progress.lessons}
        pending = sorted(
            (name, first) for name, _, first, _ in ranges if name not in trained
        )
        complete, incomplete = (
            (pending[:-1], pending[-1:]) if keep_last else (pending, [])
        )

        train_df = games_df.filter(col("dataset").isin([name for name, _ in complete]))
        if reopened_ids := [
            key
            for name, key, _, last in ranges
            if name in trained and last > progress.last_batch
        ]:
            is_reopened = col("dataset_id").isin(reopened_ids)
            seen_df = self._clean_games(
                [batch_id for batch_id in batch_ids if batch_id <= progress.last_batch]
            )
            late_df = games_df.filter(is_reopened).join(
                seen_df.filter(is_reopened), list(GAME_KEY), "left_anti"
            )
            train_df = train_df.unionByName(late_df.dropDuplicates(list(GAME_KEY)))
        if complete or (reopened_ids and not train_df.isEmpty()):
            first_open = min(
                (first for _, first in incomplete), default=batch_ids[-1] + 1
            )
            self._learn(
                train_df,
                progress._replace(
                    first_open_batch=first_open, last_batch=batch_ids[-1]
                ),
            )

    def _learn(self, games_df: DataFrame, progress: _Progress) -> None:
        """For each dataset, evaluate the current model, update the scaler and train for one pass."""
        inputs = self.inputs
        state = self._resume()
        history = list(progress.lessons)
        stats = dict(
            sorted(build_input_scaler(inputs).fit_each(games_df, "dataset").items())
        )
        moments = progress.moments or [(0, 0, 0)] * len(inputs.numeric)
        scalers = [ScalerModel(inputs.measured_columns, inputs.scaled_columns, moments)]
        for scaler in stats.values():
            scalers.append(ScalerModel.merged([scalers[-1], scaler]))

        games_df = games_df.withColumn(
            "part", array_position(lit(list(stats)), col("dataset")) - 1
        )
        extra_columns = [
            "part",
            sampling_hash(GAME_KEY, self.seed),
            expr("false AS held_out"),
        ]
        df = inputs.training_rows(
            ScalerModel.transform_each(games_df, "part", scalers[1:]),
            extra_columns,
            scaled=True,
        )
        with laid_out(
            df,
            dict(enumerate(scaler.games for scaler in stats.values())),
            *self.settings.layout,
        ) as parts:
            for index, (name, old, new) in enumerate(zip(stats, scalers, scalers[1:])):
                state = replace(
                    state,
                    tested=(
                        _rescale_network(state.network, old, new) if history else None
                    ),
                )
                ((state, _, scores),) = run_pass(
                    parts[index], [state], (self.seed, len(history)), test_all=True
                )
                history.append(
                    TrainingReport(
                        name,
                        stats[name].games,
                        old.games,
                        *(scores.means() if history else ()),
                    )
                )

        model = OutcomeModel(
            [CleanGames(inputs), scalers[-1], NetworkModel(state.network, inputs)]
        )
        progress = progress._replace(lessons=history, moments=scalers[-1].moments)
        self.models.save(
            model,
            progress=json.dumps(progress._asdict()).encode(),
            optimiser=state.state.tobytes(),
        )

    def _resume(self) -> TrainingState:
        settings = self.settings
        network = untrained_network(self.inputs, self.settings.hidden, self.seed)
        state = (
            np.frombuffer(self.models.attachment("optimiser"), np.float32)
            if self.models.version()
            else None
        )
        return TrainingState(
            network,
            state,
            settings.learning_rate,
            settings.dropout,
            settings.batch_size,
        )


def _rescale_network(
    network: Network, old_scaler: ScalerModel, new_scaler: ScalerModel
) -> Network:
    """Return a network whose predictions under ``new_scaler`` match those of ``network`` under ``old_scaler``."""
    moment_pairs = list(zip(old_scaler.moments, new_scaler.moments))
    scale_ratios = np.array([new.scale / old.scale for old, new in moment_pairs])
    return network.after_map(
        scale_ratios,
        np.array([(new.mean - old.mean) / old.scale for old, new in moment_pairs]),
    )
