"""Pipeline stages that standardise numeric columns with their mean and population standard deviation.

Spark's ``StandardScaler`` is unsuitable: it divides by n - 1, requires vectors, and its models cannot be merged.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from plyhouse.ml.persistence import PersistableStage


class Moments(NamedTuple):
    """The count, mean and population variance of one column."""

    games: int
    mean: float
    variance: float

    @property
    def scale(self) -> float:
        """The standard deviation, or 1 for a constant column, which then scales to 0."""
        return math.sqrt(self.variance) or 1.0

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        count = self.games + other.games
        weight = other.games / max(count, 1)
        delta = other.mean - self.mean
        variance = (
            (1 - weight) * self.variance
            + weight * other.variance
            + weight * (1 - weight) * delta**2
        )
        return Moments(count, self.mean + weight * delta, variance)


class Scaler(Estimator, HasInputCols, HasOutputCols, PersistableStage):
    """Computes the moments of ``inputCols`` in one aggregation. Nulls are ignored; all-null columns stay unscaled."""

    def __init__(self, inputCols: Sequence[str] = (), outputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=inputCols, outputCols=outputCols)

    def fit_each(
        self, dataset: DataFrame, group_col: str
    ) -> dict[Hashable, ScalerModel]:
        """Fit one model per value of a low-cardinality column, such as the dataset name."""
        return {
            row[0]: self._model(row[1:])
            for row in dataset.groupBy(group_col).agg(*self._aggregates()).collect()
        }

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        return self._model(dataset.agg(*self._aggregates()).first())

    def _aggregates(self) -> list[Column]:
        # Summing a constant can accumulate floating-point error, so detect constant columns by comparing min and max.
        moments_template = """struct(count({0}), if(min({0}) < max({0}), avg({0}), double(nvl(min({0}), 0))),
            if(min({0}) < max({0}), var_pop({0}), 0))"""
        return [
            expr(moments_template.format(f"`{name}`")) for name in self.getInputCols()
        ]

    def _model(self, column_stats: Iterable[Sequence]) -> ScalerModel:
        return ScalerModel(
            self.getInputCols(),
            self.getOutputCols(),
            [Moments(*values) for values in column_stats],
        )


class ScalerModel(Model, HasInputCols, HasOutputCols, PersistableStage):
    """Adds scaled ``outputCols`` using the statistics as literals, so it supports batch and streaming DataFrames."""

    statistics = Param(
        Params._dummy(),
        "statistics",
        "each input's count, mean and variance",
        TypeConverters.toListListFloat,
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCols: Sequence[str] = (),
        moments: Iterable[Moments] = (),
    ):
        super().__init__()
        self._set(
            inputCols=inputCols,
            outputCols=outputCols,
            statistics=list(map(list, moments)),
        )

    @classmethod
    def merged(cls, models: Iterable[ScalerModel]) -> ScalerModel:
        """Merge one or more fitted models without rescanning their data."""
        first, *_ = models = list(models)
        by_column = zip(*(model.moments for model in models), strict=True)
        return cls(
            first.getInputCols(),
            first.getOutputCols(),
            [reduce(Moments.merge, stats) for stats in by_column],
        )

    @staticmethod
    def transform_each(
        dataset: DataFrame, model_index_col: str, models: Sequence[ScalerModel]
    ) -> DataFrame:
        """Scale each row with the model selected by the zero-based index in ``model_index_col``."""
        first = models[0]
        model_index = col(model_index_col).cast("int")
        for index, (name, output) in enumerate(
            zip(first.getInputCols(), first.getOutputCols())
        ):
            moments = [model.moments[index] for model in models]
            means = lit([stats.mean for stats in moments])
            scales = lit([stats.scale for stats in moments])
            dataset = dataset.withColumn(
                output, (col(name) - means[model_index]) / scales[model_index]
            )
        return dataset

    @property
    def moments(self) -> list[Moments]:
        """The moments of each input column."""
        return [
            Moments(int(count), *stats)
            for count, *stats in self.getOrDefault(self.statistics)
        ]

    @property
    def games(self) -> int:
        """The number of rows used for fitting, taken as the largest non-null count of any input column."""
        return max((stats.games for stats in self.moments), default=0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = zip(
            self.getOutputCols(), self.getInputCols(), self.moments, strict=True
        )
        return dataset.withColumns(
            {
                output: (col(name) - stats.mean) / stats.scale
                for output, name, stats in columns
            }
        )
