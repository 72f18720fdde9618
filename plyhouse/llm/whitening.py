"""PCA whitening of embeddings: project onto the principal components and scale each to unit variance.

Tasks aggregate the vector sums and then the centred outer products, so their output size depends only on the dimension.
``qdwh`` computes the eigendecomposition of the covariance, and the whitening matrix is broadcast to avoid a shuffle.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, lit, nvl, size

from plyhouse.errors import ModelError
from plyhouse.llm.corpus import MAX_BROADCAST_BYTES, cache_per_worker
from plyhouse.llm.qdwh import leading_eigenpairs
from plyhouse.operators.sums import NamedArrays, sum_over_tasks
from plyhouse.sources.filesystem import Folder

# Maximum dimension for which a square matrix of doubles fits within the broadcast limit.
MOST_DIMENSIONS = math.isqrt(MAX_BROADCAST_BYTES // 8) - 8

# Relative to the largest variance. Anything smaller is too close to rounding error to divide by safely.
_MIN_VARIANCE = 1e-11

_SAVED_FOLDER = "whitening"
_SAVED_FILE = "arrays.npz"


@dataclass(frozen=True)
class WhiteningModel:
    """Statistics fitted on ``count`` vectors: their ``sums``, ``total_variance`` and principal components.

    The components are the columns of ``axes``, sorted by descending ``variances``. The largest-magnitude entry of each
    is positive.
    """

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model atomically to a folder, so that future vectors can be projected into the same space.

        An existing model is never overwritten, because the vectors it has whitened would no longer be comparable.
        """
        target = Folder(spark, folder)
        if target.has(_SAVED_FOLDER):
            raise ModelError(f"{target.path} holds a whitening already.")
        np.savez(buffer := io.BytesIO(), **vars(self))
        with target.new_subfolder(_SAVED_FOLDER) as staging_path:
            Folder(spark, staging_path).write(_SAVED_FILE, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        """Load a model written by ``save``. The round trip is bit-exact."""
        source = Folder(spark, folder)
        if not source.has(_SAVED_FOLDER):
            raise ModelError(f"{source.path} holds no whitening.")
        with np.load(
            io.BytesIO(source.read(f"{_SAVED_FOLDER}/{_SAVED_FILE}"))
        ) as saved:
            return cls(
                **{
                    name: values if values.ndim else values.item()
                    for name, values in saved.items()
                }
            )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.sums / max(self.count, 1))
            @ self.axes
            / np.sqrt(self.variances)
        )

    def transform(
        self, df: DataFrame, vector_col: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Filter to rows with a valid vector and add the whitened vector as ``output``, without a shuffle.

        Supports streaming DataFrames. Duplicate rows and other columns are preserved, except that an existing
        ``output`` column is replaced. Vectors shorter than the fitted dimension are zero-padded; longer ones are
        truncated.
        """
        get_model = cache_per_worker(df.sparkSession, lambda: self)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            values = get_model().apply(_as_matrix(vectors, len(get_model().sums)))
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * values.shape[1], values.ravel()
            )

        # Marked nondeterministic only to stop Spark from inlining the UDF into a filter and evaluating it twice.
        return df.filter(is_valid_vector(vector_col)).withColumn(
            output, whiten.asNondeterministic()(_as_double_array(vector_col))
        )

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity, or 0 with no vectors."""

        def compute_moments(batches: Iterator[pa.RecordBatch]) -> NamedArrays:
            for batch in batches:
                yield from _moments(self.apply(_as_matrix(batch[0], len(self.sums))))

        sums = sum_over_tasks(_select_valid_vectors(df, vector_col), compute_moments)
        return (
            float(
                np.abs(_covariance(sums) - np.eye(len(self.variances))).max(initial=0)
            )
            if sums
            else 0.0
        )


def is_valid_vector(vector_col: str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN elements."""
    is_finite = forall(
        _as_double_array(vector_col), lambda x: nvl(F.abs(x) < math.inf, lit(False))
    )
    return nvl(is_finite, lit(False))


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", num_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``num_components`` (default: all) components of the population covariance of the valid vectors.

    Every row has equal weight, so deduplicate first if duplicates should count only once. Shorter vectors are
    zero-padded to the longest. Zero-variance directions cannot be whitened and are dropped, so fewer than two vectors
    yield no components. Repeated eigenvalues get arbitrary orthogonal eigenvectors. Other columns are ignored.
    """
    vectors_df = _select_valid_vectors(df, vector_col)
    count, dim = vectors_df.agg(
        F.count("*"), nvl(F.max(size("vector")), lit(0))
    ).first()
    if dim > MOST_DIMENSIONS:
        raise ModelError(
            f"A whitening of more than {MOST_DIMENSIONS} dimensions is too large to send to tasks."
        )
    if not dim:
        return WhiteningModel(count, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> NamedArrays:
        return (("sums", _as_matrix(batch[0], dim).sum(axis=0)) for batch in batches)

    sums = sum_over_tasks(vectors_df, sum_vectors)["sums"]

    def compute_centred_moments(batches: Iterator[pa.RecordBatch]) -> NamedArrays:
        for batch in batches:
            yield from _moments(_as_matrix(batch[0], dim) - sums / count)

    covariance = _covariance(sum_over_tasks(vectors_df, compute_centred_moments))
    variances, axes = leading_eigenpairs(
        covariance, dim if num_components is None else num_components
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    # Rounding error in the mean makes even identical vectors deviate from it by about this much.
    noise_floor = np.sum((np.finfo(float).eps * sums / count) ** 2)
    has_variance = variances > max(
        _MIN_VARIANCE * variances.max(initial=0), noise_floor
    )
    return WhiteningModel(
        count,
        sums,
        float(covariance.trace()),
        variances[has_variance],
        axes[:, has_variance],
    )


def _as_double_array(vector_col: str) -> Column:
    return col(vector_col).cast("array<double>")


def _select_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    return df.filter(is_valid_vector(vector_col)).select(
        _as_double_array(vector_col).alias("vector")
    )


def _as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _moments(centred: np.ndarray) -> NamedArrays:
    return (
        ("count", len(centred)),
        ("sums", centred.sum(axis=0)),
        ("products", centred.T @ centred),
    )


def _covariance(moments: dict[str, np.ndarray]) -> np.ndarray:
    """Compute the covariance, correcting for the residual mean left by rounding (Chan, Golub and LeVeque, 1983)."""
    residual_mean = moments["sums"] / moments["count"]
    return moments["products"] / moments["count"] - np.outer(
        residual_mean, residual_mean
    )
