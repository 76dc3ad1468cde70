"""A hinge-loss solver that keeps no copy of the rows. Features too wide to materialise are recomputed on each pass.

To minimise the number of passes, it uses the primal-dual Newton method (Chan, Golub and Mulet 1999) on a smoothed hinge
loss. The smoothing width is reduced until the resulting duality gap is negligible. Each pass is a single fixed-size
aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from tabinsight.functions.matrices import to_matrix
from tabinsight.ml.training import MIN_PARTITION_ROWS, TrainingSet

# Per-row dual variables are not stored. They are recomputed from this many of the most recent iterates.
_TRAIL = 8
_NARROWING = 3
# Number of expanded feature values to process at a time.
_SLICE_VALUES = 2**17


@dataclass(frozen=True)
class HingeLossSolver:
    """Minimises ``cost * total hinge loss + ||weights||^2 / 2`` for a linear model on ``widen(features) @ basis``."""

    widen: Callable[[np.ndarray], np.ndarray]
    basis: np.ndarray
    cost: float
    max_passes: int

    def solve(
        self, training: TrainingSet, tolerance: float
    ) -> tuple[np.ndarray, float]:
        """Return weights and an intercept that minimise the objective over all rows to roughly the relative ``tolerance``."""
        coefficients, _ = self._descend(training, tolerance)
        return coefficients[:-1], float(coefficients[-1])

    def _start(
        self, training: TrainingSet, tolerance: float
    ) -> tuple[np.ndarray, float]:
        if training.size > MIN_PARTITION_ROWS:
            subsample = training.thinned()
            if len(subsample.labels) == 2 and subsample.size < training.size:
                return self._descend(subsample, _NARROWING * tolerance)
        return np.zeros(len(self.basis) + 1), 1.0

    def _descend(
        self, training: TrainingSet, tolerance: float
    ) -> tuple[np.ndarray, float]:
        """Run Newton iterations and return the coefficients (weights, then intercept) and the final smoothing width."""
        initial, smoothing = self._start(training, tolerance)
        iterates = [initial]
        smoothing_history = [smoothing]
        augmented_basis = np.eye(len(initial))
        augmented_basis[:-1, :-1] = self.basis
        for _ in range(self.max_passes):
            iterate_matrix = np.column_stack(iterates)
            sums = training.summed(
                partial(
                    _aggregate_loss_terms,
                    self.widen,
                    augmented_basis @ iterate_matrix,
                    smoothing_history,
                )
            )
            previous_loss, loss, gap, loss_gradient, loss_hessian = np.split(
                self.cost * sums, [1, 2, 3, 3 + len(initial)]
            )
            penalties = (iterate_matrix[:-1, -2:] ** 2).sum(axis=0) / 2
            abs_tolerance = tolerance * (loss + penalties[-1])
            if loss + penalties[-1] > previous_loss + penalties[0] + abs_tolerance:
                iterates[-1] = (iterates[-2] + iterates[-1]) / 2
                continue

            gradient = augmented_basis.T @ loss_gradient + np.append(
                iterates[-1][:-1], 0
            )
            hessian = augmented_basis.T @ loss_hessian.reshape(
                augmented_basis.shape
            ) @ augmented_basis + np.diag(np.append(np.ones(len(self.basis)), 0))
            step = -np.linalg.solve(hessian, gradient)
            predicted_decrease = abs(gradient @ step)
            if gap + predicted_decrease <= 2 * abs_tolerance:
                return iterates[-1], smoothing
            if gap > max(abs_tolerance, predicted_decrease / _NARROWING**2):
                smoothing /= _NARROWING
            iterates = [*iterates, iterates[-1] + step][-_TRAIL:]
            smoothing_history = [*smoothing_history, smoothing][-_TRAIL:]
        raise RuntimeError(
            f"The hinge loss with cost {self.cost} did not converge in {self.max_passes} passes."
        )


def _aggregate_loss_terms(
    widen: Callable[[np.ndarray], np.ndarray],
    trail: np.ndarray,
    corners: Sequence[float],
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Compute the losses at the last two iterates, and the duality gap, gradient and Hessian at the latest.

    ``trail`` holds one iterate per column, and ``corners`` holds the corresponding smoothing widths.
    """
    losses = np.zeros(2)
    gap = 0.0
    gradient = np.zeros(len(trail))
    hessian = np.zeros((len(trail), len(trail)))
    chunk_size = max(_SLICE_VALUES // (len(trail) - 1), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            design_matrix = np.column_stack(
                [widen(to_matrix(chunk["features"])), np.ones(len(chunk))]
            )
            signs = 2.0 * chunk["label"].to_numpy() - 1
            residuals = 1 - signs * (trail.T @ design_matrix.T)
            norms = np.sqrt(residuals**2 + np.square(corners)[:, None])
            soft_signs = residuals / norms
            duals = np.zeros(len(chunk))
            for soft_sign, norm, delta in zip(
                soft_signs, norms, np.diff(residuals, axis=0)
            ):
                duals = np.clip(
                    soft_sign + (1 - duals * soft_sign) * delta / norm, -1, 1
                )

            losses += (
                residuals[-2:] + np.sqrt(residuals[-2:] ** 2 + corners[-1] ** 2)
            ).sum(axis=1) / 2
            gap += (np.abs(residuals[-1]) - soft_signs[-1] * residuals[-1]).sum() / 2
            gradient -= (signs * (1 + soft_signs[-1]) / 2) @ design_matrix
            design_matrix *= np.sqrt(
                np.maximum(1 - duals * soft_signs[-1], 0) / (2 * norms[-1])
            )[:, None]
            hessian += design_matrix.T @ design_matrix
    return np.concatenate([losses, [gap], gradient, hessian.ravel()])
