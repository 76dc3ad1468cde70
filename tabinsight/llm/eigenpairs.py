"""Compute the leading eigenpairs of a symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form, Sturm counts bracket the requested eigenvalues, and
inverse iteration finds their eigenvectors (Golub and Van Loan, Matrix Computations, sections 8.3 and 8.4).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabinsight.functions.draws import SEED

_EPSILON = np.finfo(float).eps
# Inverse iteration loses orthogonality when eigenvalues are closer than this fraction of the matrix norm.
_CLUSTER_GAP = 1e-3
_INVERSE_ITERATIONS = 5


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``) entries."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """An upper bound on the magnitude of every eigenvalue."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` leading eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = leading_eigenvalues(tridiagonal, count)
    vectors = eigenvectors(tridiagonal, eigenvalues)
    for reflector in reversed(reflectors):
        tail = vectors[-len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    return eigenvalues * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    )


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the unit Householder vectors of the reduction."""
    work, reflectors = matrix.astype(float), []
    for step in range(len(work) - 2):
        subcolumn = work[step + 1 :, step]
        submatrix = work[step + 1 :, step + 1 :]
        if not subcolumn[1:].any():
            continue
        scale = np.abs(subcolumn).max()
        reflector = subcolumn / scale
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        update = 2 * (submatrix @ reflector)
        update -= (reflector @ update) * reflector
        submatrix -= np.column_stack([reflector, update]) @ np.vstack(
            [update, reflector]
        )
        subcolumn[0] = -signed_norm * scale
        reflectors.append(reflector)
    return Tridiagonal(np.diag(work).copy(), np.diag(work, -1).copy()), reflectors


def count_eigenvalues_below(matrix: Tridiagonal, shifts: np.ndarray) -> np.ndarray:
    """Count the eigenvalues below each shift from the negative pivots of the shifted matrix (Sturm count)."""
    min_pivot = _EPSILON**2 * matrix.norm
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for diag, off_diag_squared in zip(matrix.diagonal, np.append(0, matrix.beside**2)):
        pivots = diag - shifts - off_diag_squared / pivots
        pivots[np.abs(pivots) < min_pivot] = -min_pivot
        counts += pivots < 0
    return counts


def leading_eigenvalues(matrix: Tridiagonal, count: int) -> np.ndarray:
    """Return the largest eigenvalues in descending order, using vectorised bisection to machine precision."""
    ranks = len(matrix.diagonal) - 1 - np.arange(count)
    low = np.full(count, -matrix.norm)
    width = 2 * matrix.norm
    while width > _EPSILON**1.5 * matrix.norm:
        width /= 2
        low = np.where(
            count_eigenvalues_below(matrix, low + width) <= ranks, low + width, low
        )
    return low


def eigenvectors(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Return unit eigenvectors for eigenvalues given in descending order, reorthogonalising within each cluster."""
    vectors = np.random.default_rng(SEED).standard_normal(
        (len(matrix.diagonal), len(eigenvalues))
    )
    cluster_start, shift = 0, np.inf
    for i, eigenvalue in enumerate(eigenvalues):
        if i and eigenvalues[i - 1] - eigenvalue > _CLUSTER_GAP * matrix.norm:
            cluster_start = i
        # Perturb equal shifts, which would otherwise favour the same eigenvector of a repeated eigenvalue.
        shift = min(eigenvalue, shift - _EPSILON * matrix.norm)
        vector = vectors[:, i]
        cluster = vectors[:, cluster_start:i]
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_shifted(matrix, shift, vector)
            # Orthogonalise twice to remove the rounding error left by the first pass.
            vector -= cluster @ (vector @ cluster)
            vector -= cluster @ (vector @ cluster)
            vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    return vectors


def _solve_shifted(matrix: Tridiagonal, shift: float, rhs: np.ndarray) -> np.ndarray:
    """Solve ``(matrix - shift * I) x = rhs`` with partial pivoting. Near-zero pivots are expected and are clamped."""
    size, min_pivot = len(rhs), _EPSILON * matrix.norm
    # Each row stores three consecutive entries, starting at the column being eliminated, and its right-hand side.
    rows = np.column_stack(
        [
            np.append(0, matrix.beside),
            matrix.diagonal - shift,
            np.append(matrix.beside, 0),
            rhs,
        ]
    )
    upper, reduced_row = [], rows[0]
    for next_row in [*rows[1:], np.zeros(4)]:
        row = np.array([reduced_row[1], reduced_row[2], 0, reduced_row[3]])
        pivot_row, other_row = (
            (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
        )
        pivot_row[0] = np.copysign(max(abs(pivot_row[0]), min_pivot), pivot_row[0])
        upper.append(pivot_row)
        reduced_row = other_row - other_row[0] / pivot_row[0] * pivot_row
    solution = np.zeros(size + 2)
    for i, (diag, superdiag1, superdiag2, rhs_value) in reversed(
        list(enumerate(upper))
    ):
        solution[i] = (
            rhs_value - superdiag1 * solution[i + 1] - superdiag2 * solution[i + 2]
        ) / diag
    return solution[:size]
