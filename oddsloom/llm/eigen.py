"""Compute the leading eigenpairs of a small symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form, bisection on Sturm counts finds the requested eigenvalues,
and inverse iteration finds their eigenvectors (Golub and Van Loan, Matrix Computations, chapter 8).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_BISECTIONS = 80
_INVERSE_ITERATIONS = 4
# Eigenvalues closer than this fraction of the norm form a cluster, whose eigenvectors need explicit orthogonalization.
_CLUSTER_GAP = 1e-3


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """An upper bound on the magnitude of the eigenvalues."""
        return (
            float(np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0))
            or 1.0
        )


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors, each of which acts on the trailing rows."""
    work, reflectors = matrix.astype(np.float64), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if not subcolumn[1:].any():
            continue
        scale = np.abs(subcolumn).max()
        reflector = subcolumn / scale
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        update = 2 * (submatrix @ reflector)
        update -= (reflector @ update) * reflector
        submatrix -= np.stack([reflector, update], axis=1) @ np.stack(
            [update, reflector]
        )
        subcolumn[0] = -signed_norm * scale
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


def count_eigenvalues_below(matrix: Tridiagonal, shifts: np.ndarray) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix (Sturm count)."""
    min_pivot = (_EPSILON**2) * matrix.norm
    counts = np.zeros(len(shifts), np.int64)
    pivot = np.ones(len(shifts))
    for diag_entry, off_diag_squared in zip(
        matrix.diagonal, np.append(0, matrix.beside**2)
    ):
        pivot = diag_entry - shifts - off_diag_squared / pivot
        pivot[np.abs(pivot) < min_pivot] = min_pivot
        counts += pivot < 0
    return counts


def leading_eigenvalues(matrix: Tridiagonal, k: int) -> np.ndarray:
    """Return the ``k`` largest eigenvalues in descending order, using vectorized bisection."""
    n_smaller = len(matrix.diagonal) - 1 - np.arange(k)
    low = np.full(k, -2 * matrix.norm)
    high = np.full(k, 2 * matrix.norm)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        is_above = count_eigenvalues_below(matrix, mid) > n_smaller
        low = np.where(is_above, low, mid)
        high = np.where(is_above, mid, high)
    return low


def _solve_shifted(matrix: Tridiagonal, shift: float, rhs: np.ndarray) -> np.ndarray:
    """Solve ``(matrix - shift * I) x = rhs`` by Gaussian elimination with partial pivoting.

    The system is nearly singular by design, so tiny pivots are clamped.
    """
    min_pivot = _EPSILON * matrix.norm
    diagonal = (matrix.diagonal - shift).tolist()
    off_diagonal = [*matrix.beside.tolist(), 0.0]
    rhs_values = rhs.tolist()

    def clamp_pivot(pivot: float) -> float:
        return pivot if abs(pivot) > min_pivot else min_pivot

    upper = []
    row = (diagonal[0], off_diagonal[0], 0.0, rhs_values[0])
    for next_row in zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs_values[1:]):
        top, bottom = (
            (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
        )
        factor = bottom[0] / clamp_pivot(top[0])
        upper.append(top)
        row = (
            bottom[1] - factor * top[1],
            bottom[2] - factor * top[2],
            0.0,
            bottom[3] - factor * top[3],
        )
    solution = [0.0, 0.0]
    for pivot, superdiag1, superdiag2, value in reversed([*upper, row]):
        solution.append(
            (value - superdiag1 * solution[-1] - superdiag2 * solution[-2])
            / clamp_pivot(pivot)
        )
    return np.array(solution[:1:-1])


def compute_eigenvectors(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Return unit eigenvectors as rows, given eigenvalues in descending order.

    Each vector is orthogonalized against the preceding vectors in its cluster.
    """
    vectors = np.random.default_rng(0).uniform(
        -1, 1, (len(eigenvalues), len(matrix.diagonal))
    )
    cluster_start, shift = 0, np.inf
    for i, eigenvalue in enumerate(eigenvalues):
        if shift - eigenvalue > _CLUSTER_GAP * matrix.norm:
            cluster_start = i
        # Perturb equal shifts: they would converge to the same direction, leaving only noise after orthogonalization.
        shift = min(eigenvalue, shift - 10 * _EPSILON * abs(eigenvalue))
        cluster = vectors[cluster_start:i]
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_shifted(matrix, shift, vectors[i])
            for _ in range(2):
                vector -= (cluster @ vector) @ cluster
            vectors[i] = vector / np.linalg.norm(vector)
    return vectors


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` of the largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = leading_eigenvalues(tridiagonal, min(k, len(matrix)))
    eigenvectors = compute_eigenvectors(tridiagonal, eigenvalues).T.copy()
    for reflector in reversed(reflectors):
        trailing_rows = eigenvectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    largest_entries = np.take_along_axis(
        eigenvectors, np.abs(eigenvectors).argmax(axis=0, keepdims=True), axis=0
    )
    return eigenvalues * scale, eigenvectors * np.sign(largest_entries)
