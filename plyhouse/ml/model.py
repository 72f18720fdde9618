"""The outcome model as a Spark ML pipeline of three stages: cleaning, scaling and a network."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.pipeline import PipelineModelReader
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, length, lit, size, when
from pyspark.sql.types import StructType

from plyhouse.errors import ModelError
from plyhouse.ml.inputs import STANDARD_INPUTS, CleanGames, HasInputs, Inputs
from plyhouse.ml.network import CLASSES, Network, log_softmax
from plyhouse.ml.persistence import PipelineWriter, PersistableStage
from plyhouse.ml.scaler import Moments, ScalerModel
from plyhouse.runtime import arrow_table
from plyhouse.sources.archive import SCHEMAS

if TYPE_CHECKING:
    from plyhouse.ml.training import Run

# Every scoring task gets a copy of the model, so its size is checked before it is saved or collected.
LARGEST_MODEL_BYTES = 1 << 30

# Maps scaled numeric features and embedding codes to one output vector per row.
Predictor = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ScoringStage(Model, HasInputs, HasOutputCol, PersistableStage):
    """Adds the outcome log probabilities as an array indexed by result code, or null for invalid inputs."""

    def __init__(self, inputs: Inputs):
        super().__init__()
        self._set(declaration=inputs.to_json(), outputCol="log_p")

    @abstractmethod
    def predictor(self) -> Callable[[], Predictor]:
        """Return a predictor factory that each task calls once. The factory holds no reference to the stage."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), apply_to_inputs(self.inputs, self.predictor(), CLASSES)
        )


class NetworkModel(ScoringStage):
    """Scores with a ``Network``, persisted as a table of tensors. ``run`` is only set on a freshly trained model."""

    data_schema = SCHEMAS["model_tensors"]

    def __init__(
        self,
        network: Network | None = None,
        inputs: Inputs = STANDARD_INPUTS,
        run: Run | None = None,
    ):
        super().__init__(inputs)
        self.network, self.run = network, run

    def predictor(self) -> Callable[[], Predictor]:
        return partial(getattr, self.network, "log_probabilities")

    def export_data(self) -> pa.Table:
        _check_model_size(sum(values.size for values in self.network.tensors.values()))
        rows = (
            (name, list(values.shape), values.ravel())
            for name, values in self.network.tensors.items()
        )
        return arrow_table(rows, StructType.fromDDL(self.data_schema))

    def import_data(self, df: DataFrame) -> None:
        self.network = _as_network(_collect_tensors(df), self.inputs)


class OnnxNetwork(ScoringStage):
    """An externally trained network: an ONNX file with inputs ``numeric`` and ``embeddings`` and output ``logits``."""

    data_schema = "payload binary"

    def __init__(self, payload: bytes = b"", inputs: Inputs = STANDARD_INPUTS):
        super().__init__(inputs)
        self.payload = payload

    def predictor(self) -> Callable[[], Predictor]:
        return partial(_onnx_predictor, self.payload)

    def export_data(self) -> pa.Table:
        return pa.table({"payload": [self.payload]})

    def import_data(self, df: DataFrame) -> None:
        (self.payload,) = _collect_file(df, "The saved network")


class OutcomeModel(PipelineModel):
    """The fitted pipeline. ``transform`` returns the clean rows with ``log_p`` and the intermediate columns."""

    @classmethod
    def from_tensors(
        cls, df: DataFrame, inputs: Inputs = STANDARD_INPUTS
    ) -> OutcomeModel:
        """Load the model from a ``tensor, dims, vals`` table that includes ``scaler_mean`` and ``scaler_scale``."""
        tensors = _collect_tensors(df)
        scaler_keys = ("scaler_mean", "scaler_scale")
        return cls._around(
            NetworkModel(_as_network(tensors, inputs, scaler_keys), inputs),
            *map(tensors.get, scaler_keys),
        )

    @classmethod
    def from_onnx(
        cls, files_df: DataFrame, file_name: str = "model.onnx"
    ) -> OutcomeModel:
        """Load the named ONNX model from a ``file_name, payload, scaler_mean, scaler_scale`` table."""
        model_df = files_df.filter(col("file_name") == file_name)
        payload, *scaler_stats = _collect_file(
            model_df, f"The model file {file_name}", "scaler_mean", "scaler_scale"
        )
        return cls._around(OnnxNetwork(payload), *scaler_stats)

    @classmethod
    def _around(
        cls, scorer: ScoringStage, means: Sequence[float], scales: Sequence[float]
    ) -> OutcomeModel:
        inputs = scorer.inputs
        moments = [
            Moments(0, float(mean), float(sd) ** 2) for mean, sd in zip(means, scales)
        ]
        return cls(
            [
                CleanGames(inputs),
                ScalerModel(inputs.measured_columns, inputs.scaled_columns, moments),
                scorer,
            ]
        )

    @classmethod
    def read(cls) -> PipelineModelReader:
        return _OutcomeModelReader(cls)

    def write(self) -> PipelineWriter:
        return PipelineWriter(self)

    def copy(self, extra: dict | None = None) -> OutcomeModel:
        return OutcomeModel(super().copy(extra).stages)

    @property
    def scaler(self) -> ScalerModel:
        return self.stages[1]

    @property
    def scorer(self) -> ScoringStage:
        return self.stages[2]

    @property
    def inputs(self) -> Inputs:
        return self.scorer.inputs

    @property
    def network(self) -> Network:
        return self.scorer.network

    @property
    def run(self) -> Run | None:
        """The training run, or ``None`` for a loaded model."""
        return self.scorer.run

    def scale(self, df: DataFrame) -> DataFrame:
        """Preprocess and scale all rows for the scoring stage, keeping invalid rows."""
        cleaner = self.stages[0]
        return self.scaler.transform(
            cleaner.transform(df, {cleaner.handleInvalid: "keep"})
        )

    def score(self, df: DataFrame, output: str = "log_p") -> DataFrame:
        """Score the DataFrame, keeping invalid rows and adding only the ``output`` column."""
        scored_df = self.scorer.transform(
            self.scale(df), {self.scorer.outputCol: output}
        )
        return scored_df.drop(
            *self.inputs.measured_columns, *self.inputs.scaled_columns
        )


class _OutcomeModelReader(PipelineModelReader):
    def load(self, path: str) -> OutcomeModel:
        return OutcomeModel(super().load(path).stages)


def untrained_network(inputs: Inputs, hidden: Sequence[int], seed: int) -> Network:
    """Create a randomly initialised network whose input layer matches ``inputs``."""
    embedding_specs = [
        (role.rows, role.width, role.slots) for role in inputs.embedded.values()
    ]
    return Network.random(len(inputs.numeric), embedding_specs, hidden, seed)


def _as_network(
    tensors: dict[str, np.ndarray], inputs: Inputs, extra_required: Sequence[str] = ()
) -> Network:
    template = untrained_network(
        inputs, [1] * len(Network(tensors, ()).hidden_layers), seed=0
    )
    if missing := sorted({*template.tensors, *extra_required} - tensors.keys()):
        raise ModelError(
            f"The model or its scaler is missing; train one first. Not found: {', '.join(missing)}."
        )
    return template.replacing(**{name: tensors[name] for name in template.tensors})


def _collect_tensors(df: DataFrame) -> dict[str, np.ndarray]:
    _check_model_size(df.agg(F.sum(greatest(size("vals"), lit(1)))).first()[0] or 0)
    table = df.select("tensor", "dims", "vals").toArrow()
    return {
        name.as_py(): flat.values.to_numpy().reshape(dims.as_py())
        for name, dims, flat in zip(*table.columns)
    }


def _check_model_size(num_values: int) -> None:
    if 4 * num_values > LARGEST_MODEL_BYTES:
        raise ModelError(
            f"The model exceeds the {LARGEST_MODEL_BYTES} bytes that a task may be sent."
        )


def _collect_file(files_df: DataFrame, description: str, *columns: str) -> tuple:
    row = files_df.select(
        when(length("payload") <= LARGEST_MODEL_BYTES, col("payload")), *columns
    ).first()
    if row is None:
        raise ModelError(f"{description} is missing.")
    if row[0] is None:
        raise ModelError(
            f"{description} exceeds the {LARGEST_MODEL_BYTES} bytes that a task may be sent."
        )
    return bytes(row[0]), *row[1:]


def _onnx_predictor(payload: bytes) -> Predictor:
    """Open a single-threaded inference session. Only this function requires the optional ``onnxruntime`` package."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        payload, options, providers=["CPUExecutionProvider"]
    )

    def predict(numeric: np.ndarray, codes: np.ndarray) -> np.ndarray:
        (logits,) = session.run(
            ["logits"], {"numeric": numeric.astype(np.float32), "embeddings": codes}
        )
        return log_softmax(logits.astype(np.float64))

    return predict


def apply_to_inputs(
    inputs: Inputs, predictor_factory: Callable[[], Predictor], num_outputs: int
) -> Column:
    """Return an array column of ``num_outputs`` doubles per scaled row, or null where the inputs are invalid.

    Rows are scored one Arrow batch at a time, in double precision and without a shuffle.
    """
    num_numeric = len(inputs.numeric)

    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        predict = predictor_factory()
        for is_valid, *columns in batches:
            valid_mask = is_valid.fill_null(False).to_numpy(zero_copy_only=False)
            predictions = np.zeros((len(valid_mask), num_outputs))
            if valid_mask.any():
                filtered = [column.filter(is_valid) for column in columns]
                numeric, codes = (
                    _as_matrix(cols, valid_mask.sum())
                    for cols in (filtered[:num_numeric], filtered[num_numeric:])
                )
                predictions[valid_mask] = predict(numeric, codes.astype(np.int64))
            offsets = np.arange(len(valid_mask) + 1, dtype=np.int32) * num_outputs
            yield pa.ListArray.from_arrays(
                offsets, predictions.ravel(), mask=pa.array(~valid_mask)
            )

    # Marked nondeterministic only to stop Spark from inlining the UDF into a filter and evaluating it twice.
    score_udf = arrow_udf(score, "array<double>").asNondeterministic()
    return score_udf(inputs.are_usable(), *inputs.scaled_columns, *inputs.embedded)


def _as_matrix(columns: list[pa.Array], num_rows: int) -> np.ndarray:
    """Stack numeric or fixed-length list columns horizontally into a matrix of doubles."""
    flattened = (
        column.flatten() if pa.types.is_list(column.type) else column
        for column in columns
    )
    return np.hstack(
        [
            np.empty((num_rows, 0)),
            *(values.to_numpy().reshape(num_rows, -1) for values in flattened),
        ]
    )
