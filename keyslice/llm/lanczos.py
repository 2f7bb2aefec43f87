"""Truncated SVD of a tall matrix using Golub-Kahan-Lanczos bidiagonalisation.

Alternating products ``X v`` and ``Xᵀ u`` build orthonormal bases ``V`` and ``U`` in which ``X`` is
bidiagonal. Each new vector is fully reorthogonalised against the earlier vectors of its basis. The
SVD of the small bidiagonal matrix then gives the SVD of ``X``.

A left vector has one entry per row, so it is never stored. It is represented by the coefficient
vector ``w`` with ``u = X w`` and is only computed inside the tasks that multiply by it. To keep
``w`` bounded even when ``X`` is singular, a multiple of the identity is appended to ``X``, as in
damped least squares. This leaves the singular vectors unchanged and shifts the squared singular
values by a known constant.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

# Given ``w``, computes ``u = X w`` and returns ``Xᵀ u`` and ``uᵀ u``.
MatVecFn = Callable[[np.ndarray], tuple[np.ndarray, float]]

# Damping factor and round-off tolerance, both relative to the Frobenius norm.
_DAMPING = 0.01
_NOISE_TOLERANCE = 1e-15
# Squared singular values below this fraction of their sum are not reliably distinct from zero.
_MIN_VARIANCE_RATIO = 1e-12


def top_singular_vectors(
    matvec: MatVecFn, n_cols: int, sum_of_squares: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` squared singular values, descending, and their right vectors as rows.

    Zero singular values are omitted. Each vector's largest-magnitude entry is positive. ``matvec``
    is called at most ``n_cols`` times, and fewer if a few components explain almost all variance.

    Args:
        sum_of_squares: Sum of the squared matrix entries (the squared Frobenius norm).
    """
    if not sum_of_squares:
        return np.zeros(0), np.zeros((0, n_cols))
    norm = math.sqrt(sum_of_squares)
    rng = np.random.default_rng(0)
    shift = (_DAMPING * norm) ** 2
    # One row per iteration: the right vector, and the left vector's ``w`` and ``Xᵀ u``.
    right_basis, left_coeffs, left_products = (np.zeros((0, n_cols)) for _ in range(3))
    diagonal, superdiagonal = [], []
    v = _normalise(rng.standard_normal(n_cols))
    while True:
        right_basis = np.vstack([right_basis, v])
        w = _orthogonalise(v, left_coeffs, left_products)
        product, squared_norm = matvec(w)
        alpha = math.sqrt(squared_norm + shift * (w @ w))
        left_coeffs = np.vstack([left_coeffs, w / alpha])
        left_products = np.vstack([left_products, (product + shift * w) / alpha])
        diagonal.append(alpha)
        v = _orthogonalise(left_products[-1], right_basis, right_basis)
        beta = float(np.linalg.norm(v))

        bidiagonal = np.diag(diagonal) + np.diag(superdiagonal, 1)
        residual_variance = (
            sum_of_squares + len(right_basis) * shift - np.sum(bidiagonal**2)
        )
        if len(right_basis) == n_cols or _has_converged(
            bidiagonal, beta, residual_variance, k, norm
        ):
            break
        if beta <= _NOISE_TOLERANCE * norm:
            # Invariant subspace: restart to find the other vectors of repeated singular values.
            beta = 0.0
            v = _orthogonalise(rng.standard_normal(n_cols), right_basis, right_basis)
        superdiagonal.append(beta)
        v = _normalise(v)

    _, singular_values, rotation = np.linalg.svd(bidiagonal)
    squared_values = singular_values[:k] ** 2 - shift
    squared_values = squared_values[
        squared_values > _MIN_VARIANCE_RATIO * sum_of_squares
    ]
    vectors = rotation[: len(squared_values)] @ right_basis
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1
    )
    return squared_values, vectors * np.sign(largest_entries)


def _has_converged(
    bidiagonal: np.ndarray, beta: float, residual_variance: float, k: int, norm: float
) -> bool:
    """Check that the top ``k`` vectors converged and no larger value lies outside the subspace."""
    if residual_variance * k > norm**2:
        return False
    left_vectors, singular_values, _ = np.linalg.svd(bidiagonal)
    kth_squared_value = (
        singular_values[k - 1] ** 2 - (_DAMPING * norm) ** 2
        if len(singular_values) >= k
        else 0
    )
    within_tolerance = (
        beta * np.abs(left_vectors[-1, :k]).max() <= _NOISE_TOLERANCE * norm
    )
    return within_tolerance and residual_variance <= max(
        kth_squared_value, _MIN_VARIANCE_RATIO * norm**2
    )


def _orthogonalise(
    vector: np.ndarray, basis: np.ndarray, dual_basis: np.ndarray
) -> np.ndarray:
    """Project out ``basis`` using its dual. Two Gram-Schmidt passes suffice in double precision."""
    for _ in range(2):
        vector = vector - (dual_basis @ vector) @ basis
    return vector


def _normalise(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)
