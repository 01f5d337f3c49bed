"""Eigendecomposition of a scatter matrix via pivoted Cholesky and one-sided Jacobi.

This is the method of Veselić and Hari, "A note on a one-sided Jacobi algorithm" (1989). If the
matrix equals ``L @ L.T``, rotating pairs of columns of ``L`` leaves that product unchanged. Once
the columns are orthogonal, their directions are the eigenvectors and their squared norms are the
eigenvalues. Pivoting reveals the rank and yields columns that converge in only a few sweeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps
# Lower bound on the assumed rounding error of an accumulated matrix, in units in the last place.
MIN_NOISE_FACTOR = 512
MAX_SWEEPS = 60


def eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    factor, permutation = pivoted_cholesky(scatter)
    columns = orthogonalize_columns(factor)[np.argsort(permutation)]
    norms = np.linalg.norm(columns, axis=0)
    signs = np.array([np.sign(max(column, key=abs)) for column in columns.T])
    descending = np.argsort(-norms, kind="stable")
    return norms[descending] ** 2, (columns * signs / norms)[:, descending]


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower triangular Cholesky factor of the permuted ``matrix``, and the permutation.

    Each step pivots on the dimension with the largest residual variance. Factorization stops when
    only rounding error remains, so the number of columns equals the numerical rank.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    permutation = np.arange(size)
    residual_var = matrix.diagonal().astype(float)
    tolerance = max(size, MIN_NOISE_FACTOR) * EPSILON * residual_var.max(initial=0)
    for step in range(size):
        pivot = step + residual_var[step:].argmax()
        if residual_var[pivot] <= tolerance:
            return factor[:, :step], permutation
        for array in (factor, permutation, residual_var):
            array[[step, pivot]] = array[[pivot, step]]
        residual_col = (
            matrix[permutation[step:], permutation[step]]
            - factor[step:, :step] @ factor[step, :step]
        )
        factor[step:, step] = residual_col / np.sqrt(residual_var[step])
        residual_var -= factor[:, step] ** 2
    return factor, permutation


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Return a copy of ``factor`` with its columns orthogonalized by Jacobi rotations."""
    columns = factor.T.copy()
    tolerance = 4 * np.sqrt(len(factor)) * EPSILON
    for _ in range(MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _disjoint_column_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def _disjoint_column_pairs(n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all column pairs, in batches that share no column and so can be rotated in parallel."""
    left = np.arange(n_columns)
    for index_sum in range(n_columns):
        right = (index_sum - left) % n_columns
        yield left[left < right], right[left < right]


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize each pair in place using the smaller angle; return the number of rotations."""
    a, b = columns[left], columns[right]
    aa, bb, ab = (
        np.einsum("ij,ij->i", *operands) for operands in ((a, a), (b, b), (a, b))
    )
    needs_rotation = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    cotangent = (bb - aa)[needs_rotation] / (2 * ab[needs_rotation])
    tangent = (
        np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    )[:, None]
    cosine = 1 / np.hypot(1, tangent)
    columns[left[needs_rotation]] = cosine * (
        a[needs_rotation] - tangent * b[needs_rotation]
    )
    columns[right[needs_rotation]] = cosine * (
        b[needs_rotation] + tangent * a[needs_rotation]
    )
    return int(needs_rotation.sum())
