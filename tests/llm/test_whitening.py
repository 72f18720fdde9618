"""Tests for whitening and its spectral divide-and-conquer eigensolver, using LAPACK as the reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyhouse.errors import ModelError
from plyhouse.llm import plans, qdwh, whitening
from plyhouse.llm.qdwh import leading_eigenpairs, polar_factor
from plyhouse.llm.whitening import WhiteningModel, fit_whitening
from plyhouse.runtime import literal_table
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

SPECTRA = {
    "even": np.linspace(1, 2, 40),
    "graded": np.logspace(0, -18, 40),
    "ties": [5, 5, 5, 2, 2, 1, 0, 0],
    "close": 1 + 1e-13 * np.arange(12),
    "all equal": [3] * 6,
    "indefinite": np.arange(-3, 4) * 1e30,
    "zero": [0, 0],
    "single": [7],
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues),) * 2)
    )
    return eigenvectors * eigenvalues @ eigenvectors.T


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, len(matrix))
    tolerance = 1e-13 * np.linalg.norm(matrix)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1], rel=0, abs=tolerance
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(matrix)), rel=0, abs=1e-13
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_decomposes_matrices_with_edge_case_spectra(name):
    assert_valid_eigendecomposition(make_matrix_with_spectrum(SPECTRA[name]))


@settings(max_examples=300, deadline=None, database=None)
@given(
    entries=st.lists(st.integers(-2, 2), min_size=36, max_size=36),
    size=st.integers(2, 6),
)
def test_decomposes_integer_matrices_when_shifts_equal_eigenvalues(entries, size):
    matrix = np.reshape(entries, (6, 6))[:size, :size].astype(float)
    assert_valid_eigendecomposition(matrix + matrix.T)


def test_polar_factor_matches_svd():
    u, _, vt = np.linalg.svd(
        matrix := np.random.default_rng(1).standard_normal((20, 20))
    )
    assert polar_factor(matrix) == pytest.approx(u @ vt, abs=1e-12)


def test_skips_splitting_subspaces_outside_requested_components(monkeypatch):
    sizes = []
    monkeypatch.setattr(
        qdwh,
        "polar_factor",
        lambda matrix: sizes.append(len(matrix)) or polar_factor(matrix),
    )
    assert leading_eigenpairs(make_matrix_with_spectrum(SPECTRA["even"]), 2)[
        0
    ] == pytest.approx(SPECTRA["even"][:-3:-1])
    assert sizes[0] == 40 and len(sizes) < 10


def expected_rows(rows):
    valid_rows = [
        (key, x)
        for key, x in rows
        if x is not None and all(c is not None and math.isfinite(c) for c in x)
    ]
    quantized_rows = [
        (key, tuple(math.floor(256 * float(np.float32(c))) for c in x))
        for key, x in valid_rows
    ]
    distinct_vectors = np.array(list({x for _, x in quantized_rows}))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    covariance = np.cov(distinct_vectors.T, bias=True)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    for key, x in quantized_rows:
        deviation = sum((n * c - int(total)) ** 2 for c, total in zip(x, sums))
        for component in range(1, 5):
            eigenvalue = eigenvalues[-component]
            axis = eigenvectors[:, -component]
            whitened = (
                (x - sums / n)
                @ axis
                * np.sign(max(axis, key=abs))
                / math.sqrt(eigenvalue)
            )
            yield key, component, n, deviation, whitened, eigenvalue / covariance.trace(), 0.0


def write_embeddings(folder, rows):
    schema = pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float32()),
            "steps": pa.string(),
        }
    )
    table = pa.Table.from_pylist(
        [{"vec_id": key, "embedding": x, "steps": "extra"} for key, x in rows], schema
    )
    pq.write_table(table, folder / "embeddings.parquet")
    return folder


def test_stored_embeddings_match_reference(spark, medium):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(medium, "embeddings")
    ]
    assert_same_rows(
        result_df := plans.whitened_embeddings(spark, medium), expected_rows(rows)
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_drops_invalid_vectors_and_deduplicates_for_fitting(spark, tmp_path):
    rows = list(
        enumerate((1000 + np.random.default_rng(2).standard_normal((30, 6))).tolist())
    )
    rows += [rows[0]] * 50 + [
        (None, rows[1][1]),
        (40, None),
        (41, [-0.0] * 6),
        (42, [0.001] * 6),
    ]
    rows += [
        (50 + i, [1, 2, value, 4, 5, 6])
        for i, value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    assert_same_rows(
        plans.whitened_embeddings(spark, write_embeddings(tmp_path, rows)),
        expected_rows(rows),
        1e-7,
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        pytest.param([], [], id="no rows"),
        pytest.param([[], None], [], id="no entries"),
        pytest.param([[1, 2]] * 3, [], id="no variance"),
        pytest.param(
            [[1, 1], [1]],
            [(i, 1, 2, 1 << 16, 1.0 - 2 * i, 1.0, 0.0) for i in (0, 1)],
            id="ragged",
        ),
        pytest.param(
            [[3e38], [0]],
            [(i, 1, 2, None, 1.0 - 2 * i, 1.0, 0.0) for i in (0, 1)],
            id="huge",
        ),
    ],
)
def test_handles_degenerate_inputs(spark, tmp_path, vectors, expected):
    assert_same_rows(
        plans.whitened_embeddings(
            spark, write_embeddings(tmp_path, enumerate(vectors))
        ),
        expected,
    )


def test_multi_partition_fit_identity_error_and_dimension_limit(spark, monkeypatch):
    vectors = np.random.default_rng(3).standard_normal(
        (500, 5)
    ) @ np.random.default_rng(4).standard_normal((5, 9))
    embeddings_df = literal_table(
        spark, enumerate(vectors), "vector int, embedding array<double>"
    ).repartition(5)
    model = fit_whitening(embeddings_df)
    rows = sorted(model.transform(embeddings_df).collect())
    assert [row.vector for row in rows] == list(range(500))
    assert np.cov(
        [row.whitened for row in rows], rowvar=False, bias=True
    ) == pytest.approx(np.eye(5), abs=1e-10)
    scaled_df = embeddings_df.selectExpr(
        "transform(embedding, entry -> 2 * entry + 1) AS embedding"
    )
    assert model.identity_error(scaled_df) == pytest.approx(3)
    monkeypatch.setattr(whitening, "MOST_DIMENSIONS", 8)
    with pytest.raises(ModelError, match="too large"):
        fit_whitening(embeddings_df)


def test_saved_model_streaming_output_matches_batch(spark, tmp_path):
    vectors = np.random.default_rng(1).standard_normal((40, 5)) * [9, 4, 2, 1, 0]
    embeddings_df = literal_table(
        spark,
        enumerate([*vectors.tolist(), None]),
        "vec_id bigint, embedding array<double>",
    )
    embeddings_df.write.parquet(str(tmp_path / "feed"))
    model = fit_whitening(embeddings_df)
    model_dir = tmp_path / "model [é]"
    with pytest.raises(ModelError, match="no whitening"):
        WhiteningModel.load(spark, model_dir)
    model.save(spark, model_dir)
    with pytest.raises(ModelError, match="already"):
        model.save(spark, model_dir)
    loaded_model = WhiteningModel.load(spark.newSession(), model_dir)
    np.testing.assert_equal(vars(loaded_model), vars(model))

    stream_df = loaded_model.transform(
        spark.readStream.schema(embeddings_df.schema).parquet(str(tmp_path / "feed"))
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    assert writer.start(str(tmp_path / "whitened")).awaitTermination(120)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "whitened")),
        model.transform(embeddings_df).collect(),
    )
