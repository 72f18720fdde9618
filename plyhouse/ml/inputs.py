"""Model input columns, filtering of invalid games, and the train/validation split."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasHandleInvalid
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, get, lit, when

from plyhouse.features import STANDARD_FEATURES, Embedded, Features, Numeric
from plyhouse.ml.persistence import PersistableStage
from plyhouse.operators.sampling import (
    DEFAULT_SEED,
    StratifiedSample,
    sample_by_quota,
    proportional_quotas,
)
from plyhouse.sources.archive import GAME_KEY

VALIDATION_FRACTION = Fraction(1, 10)


@dataclass(frozen=True)
class Inputs:
    """A model's input columns by role, in the order the network expects. The label column is ``result``."""

    numeric: dict[str, Numeric]
    embedded: dict[str, Embedded]

    @classmethod
    def of(cls, features: Features) -> Inputs:
        """Build the inputs from the features' declared roles."""
        return cls(
            {
                feature.column: feature.role
                for feature in features
                if isinstance(feature.role, Numeric)
            },
            {
                feature.column: feature.role
                for feature in features
                if isinstance(feature.role, Embedded)
            },
        )

    @classmethod
    def from_json(cls, data: dict) -> Inputs:
        """Deserialise the output of ``to_json``."""
        return cls(
            {name: Numeric(**role) for name, role in data["numeric"].items()},
            {name: Embedded(**role) for name, role in data["embedded"].items()},
        )

    def to_json(self) -> dict:
        """Return a JSON-serialisable dict to save with the model."""
        return asdict(self)

    def __add__(self, other: Inputs) -> Inputs:
        return Inputs(self.numeric | other.numeric, self.embedded | other.embedded)

    @property
    def columns(self) -> list[str]:
        """The names of all input columns."""
        return [*self.numeric, *self.embedded]

    @property
    def measured_columns(self) -> list[str]:
        """The pipeline's column names for the numeric inputs before scaling."""
        return [f"{name}_measured" for name in self.numeric]

    @property
    def scaled_columns(self) -> list[str]:
        """The pipeline's column names for the numeric inputs after scaling."""
        return [f"{name}_scaled" for name in self.numeric]

    def measured(self) -> list[Column]:
        """Return an unscaled expression for each numeric input, applying ``log1p`` where configured."""
        return [
            expr(f"{'log1p' if role.log1p else 'double'}(`{name}`)")
            for name, role in self.numeric.items()
        ]

    def code_array(self) -> Column:
        """Concatenate the codes of all embedded inputs into one array column."""
        array_cols = (
            col(name) if role.slots > 1 else array(name)
            for name, role in self.embedded.items()
        )
        return concat(array(), *array_cols).cast("array<bigint>").alias("embeddings")

    def are_usable(self) -> Column:
        """Return whether all inputs are non-null, codes are in range and ``log1p`` inputs are non-negative."""
        checks = [
            f"`{name}` >= 0" if role.log1p else f"`{name}` IS NOT NULL"
            for name, role in self.numeric.items()
        ]
        for name, role in self.embedded.items():
            in_range = f"BETWEEN 0 AND {role.rows - 1}"
            all_in_range = f"size(`{name}`) = {role.slots} AND forall(`{name}`, code -> code {in_range})"
            checks.append(all_in_range if role.slots > 1 else f"`{name}` {in_range}")
        return expr(" AND ".join(checks))

    def is_clean(self) -> Column:
        """Return whether a row has valid inputs and a known result."""
        return expr("result BETWEEN 0 AND 2") & self.are_usable()

    def training_rows(
        self, df: DataFrame, keep: Sequence[str | Column] = (), scaled: bool = False
    ) -> DataFrame:
        """Filter to clean games and select the ``keep`` columns, then ``numeric``, ``embeddings`` and ``label``."""
        numeric = (
            array(*(self.scaled_columns if scaled else self.measured()))
            .cast("array<double>")
            .alias("numeric")
        )
        return df.filter(self.is_clean()).select(
            *keep, numeric, self.code_array(), expr("bigint(result) AS label")
        )


STANDARD_INPUTS = Inputs.of(STANDARD_FEATURES)


class HasInputs(Params):
    """Mixin for pipeline stages configured with a model's ``Inputs``."""

    declaration = Param(
        Params._dummy(),
        "declaration",
        "the model's input columns and their roles, as plain values",
    )

    @property
    def inputs(self) -> Inputs:
        return Inputs.from_json(self.getOrDefault(self.declaration))


class CleanGames(Transformer, HasInputs, HasHandleInvalid, PersistableStage):
    """Adds ``Inputs.measured_columns`` and drops invalid rows unless ``handleInvalid`` is ``keep``.

    If there is a ``result`` column, rows with an unknown result are also invalid.
    """

    def __init__(self, inputs: Inputs = STANDARD_INPUTS, handleInvalid: str = "skip"):
        super().__init__()
        self._set(declaration=inputs.to_json(), handleInvalid=handleInvalid)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = self.inputs
        handle_invalid = self.getHandleInvalid()
        if handle_invalid not in ("skip", "keep"):
            raise ValueError("handleInvalid is either skip or keep.")
        if handle_invalid == "skip":
            dataset = dataset.filter(
                inputs.is_clean()
                if "result" in dataset.columns
                else inputs.are_usable()
            )
        return dataset.withColumns(
            dict(zip(inputs.measured_columns, inputs.measured()))
        )


def sample_validation(
    clean_df: DataFrame,
    key: Sequence[str] = GAME_KEY,
    fraction: Fraction = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> StratifiedSample:
    """Hold out exactly ``fraction`` of the clean games, rounded up to a whole game and stratified by result."""

    def compute_quotas(class_counts: dict[int, int]) -> dict[int, int]:
        return proportional_quotas(
            class_counts, math.ceil(fraction * sum(class_counts.values()))
        )

    return sample_by_quota(clean_df, key, compute_quotas, stratum="result", seed=seed)


def with_split(clean_df: DataFrame, validation: StratifiedSample) -> DataFrame:
    """Add ``split`` (train or val) and ``class_val_rows``, the number of validation games with the same result."""
    quotas = lit([validation.quotas.get(result, 0) for result in range(3)]).cast(
        "array<bigint>"
    )
    split = when(validation.is_drawn, "val").otherwise("train")
    return clean_df.withColumns(
        {"split": split, "class_val_rows": get(quotas, col("result"))}
    )
