"""Ordinary least squares from moments.

A linear fit needs only column means and covariances, which can be pooled across folds. Cross-validation
therefore takes a single scan instead of one per fold. Unlike MLlib's solver, this returns the minimum-norm
solution when features are collinear.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabinsight.functions.numeric import as_number
from tabinsight.operators.lookup import collect_bounded

MAX_FOLDS = 1_000

# Eigenvalues of the correlation matrix below this threshold are rounding noise and are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model over named columns. The intercept and slopes are None if there were no training rows."""

    intercept: float | None
    slopes: dict[str, float | None]

    def predict(self) -> Column:
        """Return the prediction as a column expression."""
        terms = [F.lit(slope) * as_number(name) for name, slope in self.slopes.items()]
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Fit a least-squares model, skipping rows with a missing feature or target."""
    return _solve(_moments(df, [*features, target], F.lit(0)), features)


def predict_out_of_fold(
    df: DataFrame, features: Sequence[str], target: str, fold_column: str = "fold"
) -> Column:
    """Return each row's prediction from a model fitted on all other folds."""
    folds = _moments(df, [*features, target], F.col(fold_column))
    models = {
        held_out.fold: _solve(
            [other for other in folds if other is not held_out], features
        )
        for held_out in folds
    }
    predictions = [
        F.when(F.col(fold_column) == fold_id, model.predict())
        for fold_id, model in models.items()
    ]
    return F.coalesce(*predictions, F.lit(None).cast("double"))


def _moments(df: DataFrame, columns: Sequence[str], fold: Column) -> list[Row]:
    complete_df = df.select(
        fold.alias("fold"), *[as_number(name).alias(name) for name in columns]
    ).dropna()
    moments_df = complete_df.groupBy("fold").agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*map(F.min, columns)).alias("lows"),
        F.array(*map(F.max, columns)).alias("highs"),
        F.array(
            *[F.covar_pop(*sorted((a, b))) for a in columns for b in columns]
        ).alias("covariances"),
    )
    return sorted(collect_bounded(moments_df, MAX_FOLDS, "folds"))


def _solve(folds: Sequence[Row], features: Sequence[str]) -> LinearFit:
    """Pool the per-fold moments and solve the normal equations. The last column is the target."""
    if not folds:
        return LinearFit(None, dict.fromkeys(features))
    fold_sizes = [fold.n for fold in folds]
    num_columns = len(features) + 1
    means = np.average([fold.means for fold in folds], axis=0, weights=fold_sizes)
    second_moments = [
        np.reshape(f.covariances, (num_columns, num_columns))
        + np.outer(f.means - means, f.means - means)
        for f in folds
    ]
    covariance = np.average(second_moments, axis=0, weights=fold_sizes)

    mins = np.min([fold.lows for fold in folds], axis=0)
    maxs = np.max([fold.highs for fold in folds], axis=0)
    non_constant = np.flatnonzero(mins[:-1] < maxs[:-1])
    scales = np.sqrt(covariance[non_constant, non_constant])
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(non_constant, non_constant)] / np.outer(scales, scales)
    )
    eigenvectors = eigenvectors / scales[:, None]
    is_significant = eigenvalues > _RANK_TOLERANCE
    solution = eigenvectors[:, is_significant] @ (
        covariance[non_constant, -1]
        @ eigenvectors[:, is_significant]
        / eigenvalues[is_significant]
    )
    # The null-space component does not affect predictions, so project it out to get the minimum-norm solution.
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_significant])
    slopes = np.zeros(len(features))
    slopes[non_constant] = solution - null_basis @ (solution @ null_basis)
    return LinearFit(
        float(means[-1] - slopes @ means[:-1]), dict(zip(features, slopes.tolist()))
    )
