"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, SISC 2013).

The polar factor of the shifted matrix is +1 on eigenvectors above the shift and -1 on those below, which gives the
projector onto the former. This splits the space into two invariant subspaces, which are split recursively until
the matrix is diagonal on each. Only matrix products and QR factorisations are needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from plyhouse.errors import NotConvergedError

_EPSILON = np.finfo(float).eps

# Six weighted Halley iterations suffice for any matrix that is non-singular in double precision.
_MAX_ITERATIONS = 20
_MAX_SHIFTS = 30


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley (QDWH) iteration."""
    size = len(matrix)
    iterate = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    for _ in range(_MAX_ITERATIONS):
        a, b, c = _halley_weights(lower_bound)
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * iterate, np.eye(size)]))
        previous = iterate
        iterate = b / c * iterate + (a - b / c) / math.sqrt(c) * (q[:size] @ q[size:].T)
        lower_bound = min(
            lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2), 1
        )
        if lower_bound > 1 - 10 * _EPSILON and np.linalg.norm(
            iterate - previous
        ) < math.cbrt(_EPSILON):
            break
    return iterate


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights of the rational function that maps singular values in ``[lower_bound, 1]`` closest to 1."""
    bound_squared = lower_bound**2
    gamma = math.cbrt(4 * (1 - bound_squared) / bound_squared**2)
    root = math.sqrt(1 + gamma)
    a = root + math.sqrt(2 - gamma + 2 * (2 - bound_squared) / (bound_squared * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    The upper subspace is always split first. Subspaces entirely below the last requested eigenvalue are skipped.
    """
    tolerance = 10 * _EPSILON * math.sqrt(len(matrix)) * np.linalg.norm(matrix)
    stack = [np.eye(len(matrix))]
    eigenvectors = np.zeros((len(matrix), 0))
    while stack and eigenvectors.shape[1] < count:
        basis = stack.pop()
        block = basis.T @ matrix @ basis
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            eigenvectors = np.hstack([eigenvectors, basis])
        else:
            upper, lower = _split_spectrum(block, tolerance)
            stack += [basis @ lower, basis @ upper]
    eigenvalues = np.sum(eigenvectors * (matrix @ eigenvectors), axis=0)
    order = np.argsort(-eigenvalues, kind="stable")[:count]
    return eigenvalues[order], eigenvectors[:, order]


def _split_spectrum(
    block: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return bases of the invariant subspaces above and below a shift, skipping shifts that equal an eigenvalue."""
    identity = np.eye(len(block))
    rng = np.random.default_rng(0)
    for shift in _candidate_shifts(block, rng):
        sign = polar_factor(block - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        if 0 < (rank := round(projector.trace())) < len(block):
            basis = rng.standard_normal((len(block), rank))
            for _ in range(3):
                basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
            upper, lower = np.hsplit(basis, [rank])
            if np.linalg.norm(lower.T @ block @ upper) <= tolerance:
                return upper, lower
    raise NotConvergedError("No shift splits the spectrum.")


def _candidate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the median of the diagonal, which usually bisects the spectrum, then random shifts near the mean eigenvalue."""
    yield np.median(block.diagonal())
    mean = block.diagonal().mean()
    # There is an eigenvalue at least this far from the mean on either side.
    radius = np.linalg.norm(block - mean * np.eye(len(block))) / len(block)
    yield from mean + radius * rng.uniform(-0.5, 0.5, _MAX_SHIFTS)
