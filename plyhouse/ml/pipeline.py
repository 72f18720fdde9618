"""Training as a Spark ML ``Pipeline``: clean the games, fit the scaler, and train the network."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, fields

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import DataFrame

from plyhouse.ml.inputs import STANDARD_INPUTS, CleanGames, HasInputs, Inputs
from plyhouse.ml.model import NetworkModel, OutcomeModel
from plyhouse.ml.persistence import PersistableStage
from plyhouse.ml.scaler import Scaler
from plyhouse.ml.training import MIN_GAMES, Run, Settings, TrainingData, train_runs
from plyhouse.operators.sampling import DEFAULT_SEED
from plyhouse.sources.archive import GAME_KEY

ParamMap = dict[Param, object]


def _param(name: str, doc: str, converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class OutcomeNetwork(Estimator, HasInputs, HasSeed, PersistableStage):
    """Trains a network from random weights on clean, scaled games, holding out a stratified 10% for validation.

    ``listener`` is called with the ``Run`` before the first epoch and after every epoch.
    """

    hidden = _param(
        "hidden", "the widths of the hidden layers", TypeConverters.toListInt
    )
    learning_rate = _param("learning_rate", "Adam's step size", TypeConverters.toFloat)
    dropout = _param(
        "dropout",
        "the share dropped after each hidden layer but the last",
        TypeConverters.toFloat,
    )
    batch_size = _param("batch_size", "the rows of one update", TypeConverters.toInt)
    epochs = _param("epochs", "the passes over the training rows", TypeConverters.toInt)
    balanced = _param(
        "balanced",
        "whether each result weighs the same in the loss",
        TypeConverters.toBoolean,
    )
    quiet_start = _param(
        "quiet_start", "whether to start from the base rates", TypeConverters.toBoolean
    )
    keep_best = _param(
        "keep_best",
        "whether to keep the best epoch, not the last",
        TypeConverters.toBoolean,
    )
    shard_batches = _param(
        "shard_batches", "the updates of a copy between averages", TypeConverters.toInt
    )
    stage_shards = _param(
        "stage_shards", "the most copies that learn side by side", TypeConverters.toInt
    )
    key = _param(
        "key",
        "the columns that identify a row and decide its split",
        TypeConverters.toListString,
    )
    fewest_games = _param(
        "fewest_games", "the fewest rows that are trained on", TypeConverters.toInt
    )

    def __init__(
        self,
        settings: Settings = Settings(),
        inputs: Inputs = STANDARD_INPUTS,
        **params,
    ):
        super().__init__()
        self._setDefault(key=GAME_KEY, seed=DEFAULT_SEED, fewest_games=MIN_GAMES)
        self._set(declaration=inputs.to_json(), **asdict(settings) | params)
        self.listener: Callable[[Run], None] = lambda run: None

    @property
    def settings(self) -> Settings:
        """The hyperparameters recorded with each run."""
        values = {
            field.name: self.getOrDefault(field.name) for field in fields(Settings)
        }
        return Settings(**values | {"hidden": tuple(values["hidden"])})

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[ParamMap]
    ) -> Iterator[tuple[int, NetworkModel]]:
        """Fit one network per param map, sharing data scans if all use the same inputs, split and shard layout."""
        estimators = [self.copy(param_map) for param_map in paramMaps]
        data_configs = [
            (estimator._splitting(), estimator.settings.layout)
            for estimator in estimators
        ]
        if not data_configs or any(
            config != data_configs[0] for config in data_configs
        ):
            return enumerate([estimator._fit(dataset) for estimator in estimators])
        data = TrainingData.split(dataset, *estimators[0]._splitting())
        runs = [Run(data, estimator.settings) for estimator in estimators]
        train_runs(runs, self.listener)
        return enumerate([NetworkModel(run.network, data.inputs, run) for run in runs])

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def _splitting(self) -> tuple:
        return self.inputs, *map(
            self.getOrDefault, (self.key, self.seed, self.fewest_games)
        )


class OutcomePipeline(Pipeline):
    """Fits an ``OutcomeModel``, or one per param map when given a grid of network params."""

    def __init__(
        self,
        settings: Settings = Settings(),
        inputs: Inputs = STANDARD_INPUTS,
        **params,
    ):
        super().__init__(
            stages=[
                CleanGames(inputs),
                build_input_scaler(inputs),
                OutcomeNetwork(settings, inputs, **params),
            ]
        )

    @property
    def network(self) -> OutcomeNetwork:
        return self.getStages()[-1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[ParamMap]
    ) -> Iterator[tuple[int, OutcomeModel]]:
        """Fit one model per param map. If only network params vary, the preprocessing stages are fitted once."""
        if any(
            param.parent != self.network.uid
            for param_map in paramMaps
            for param in param_map
        ):
            return super().fitMultiple(dataset, paramMaps)
        preprocessor = Pipeline(stages=self.getStages()[:-1]).fit(dataset)
        networks = self.network.fitMultiple(preprocessor.transform(dataset), paramMaps)
        return iter(
            [
                (index, OutcomeModel([*preprocessor.stages, network]))
                for index, network in networks
            ]
        )

    def _fit(self, dataset: DataFrame) -> OutcomeModel:
        return OutcomeModel(super()._fit(dataset).stages)


def build_input_scaler(inputs: Inputs = STANDARD_INPUTS) -> Scaler:
    """Build the feature scaling stage that runs between ``CleanGames`` and the network."""
    return Scaler(inputs.measured_columns, inputs.scaled_columns)
