"""Robust locally weighted regression (LOWESS; Cleveland 1979).

A local linear fit only needs sums per value of x. Each pass therefore aggregates the rows into narrow bins
along x and fits the regressions to the aggregates. The sums are exact, but rows in a bin share a kernel weight.
Bins are narrow enough, relative to every overlapping window, that the error in this weight is below
``tolerance / 2``. They widen with the distance from the median, so the bin count grows only
logarithmically with the range.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import as_number, literal_doubles
from tabinsight.operators.quantiles import approximate_quantiles, exact_quantiles
from tabinsight.runtime import checkpoint

TOLERANCE = 0.01

_RANK_STEPS = 1_000
_CELLS_PER_TOLERANCE = 10
_OUTLIER_MAD_MULTIPLIER = 6


def robust_lowess(
    df: DataFrame,
    x: str,
    y: str,
    span: Fraction = Fraction(2, 3),
    robust_iters: int = 3,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``smoothed``: the local linear fit at each row's x, using the nearest ``span`` fraction of the rows.

    After the initial fit, ``robust_iters`` further iterations downweight rows with large residuals.
    ``tolerance`` is the allowed binning error, in units of the scatter of y, for spans of 0.5 or more.
    """
    points = df.withColumns({"_x": as_number(x), "_y": as_number(y)})
    valid_df = points.select("_x", "_y").dropna()
    edges = _cell_edges(valid_df, span, tolerance)
    if not edges:
        return df.withColumn("smoothed", F.lit(None).cast("double"))
    bucketizer = _build_bucketizer(edges)
    valid_df = checkpoint(bucketizer.transform(valid_df))

    smoothed = _fit(valid_df, F.lit(1.0), span, edges)
    for _ in range(robust_iters):
        abs_residual = F.abs(F.col("_y") - smoothed)
        scale = (
            _OUTLIER_MAD_MULTIPLIER
            * exact_quantiles(valid_df, abs_residual, {"median": 0.5}).first().median
        )
        if scale == 0:
            break
        smoothed = _fit(
            valid_df,
            (1 - F.least(abs_residual / scale, F.lit(1.0)) ** 2) ** 2,
            span,
            edges,
        )
    return bucketizer.transform(points).select(*df.columns, smoothed.alias("smoothed"))


def _build_bucketizer(edges: list[float]) -> Bucketizer:
    return Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol="_x", outputCol="_cell"
    )


def _cell_edges(points: DataFrame, span: Fraction, tolerance: float) -> list[float]:
    """Return the minimum x of each non-empty bin. Bins also split at every 0.1% quantile to isolate ties."""
    probabilities = np.linspace(0, 1, _RANK_STEPS + 1)
    quantiles = np.array(
        points.agg(
            approximate_quantiles("_x", probabilities, 0.5 / _RANK_STEPS)
        ).first()[0]
        or []
    )
    if not len(quantiles):
        return []
    span_steps = max(math.floor(_RANK_STEPS * span) - 1, 1)
    min_radius = (
        (quantiles[span_steps:] - quantiles[:-span_steps]).min() / 2
        or np.ptp(quantiles) / _RANK_STEPS
        or 1.0
    )
    scaled_x = (F.col("_x") - float(np.median(quantiles))) / float(min_radius)
    bin_id = F.floor(F.asinh(scaled_x) * _CELLS_PER_TOLERANCE / tolerance)
    bin_minima = points.groupBy(bin_id).agg(F.min("_x").alias("low")).toArrow()
    return np.union1d(quantiles, bin_minima["low"]).tolist()


def _fit(
    points: DataFrame, weight: Column, span: Fraction, edges: list[float]
) -> Column:
    """Run one LOWESS pass and return the fitted curve as an expression over ``_x`` and ``_cell``."""

    def get_by_bin(values: np.ndarray) -> Column:
        return F.get(literal_doubles(values), F.col("_cell").cast("int"))

    # Bin 0 lies below the first edge. Using u, the offset of x from the edge, avoids cancellation in the squares.
    starts = np.array([edges[0], *edges])
    weighted_df = points.withColumns(
        {"w": weight, "u": F.col("_x") - get_by_bin(starts)}
    )
    sum_exprs = {
        "w": "w",
        "wu": "w * u",
        "wuu": "w * u * u",
        "wy": "w * _y",
        "wuy": "w * u * _y",
        "u": "u",
        "n": "1",
    }
    aggregated_df = weighted_df.groupBy("_cell").agg(
        F.min("_x").alias("low"),
        F.max("_x").alias("high"),
        *[F.expr(f"sum({term}) AS {name}") for name, term in sum_exprs.items()],
    )
    bins = pd.DataFrame(sorted(aggregated_df.collect()), columns=aggregated_df.columns)
    bins["start"] = starts[bins["_cell"].astype(int)]

    centres = (bins.start + bins.u / bins.n).to_numpy()
    fitted = _fit_local_regressions(bins, centres, _compute_radii(bins, centres, span))
    slopes = np.gradient(fitted, centres) if len(bins) > 1 else np.zeros(1)
    bin_idx = np.searchsorted(bins["_cell"], np.arange(len(starts))).clip(
        max=len(bins) - 1
    )
    return get_by_bin(fitted[bin_idx]) + get_by_bin(slopes[bin_idx]) * (
        F.col("_x") - get_by_bin(centres[bin_idx])
    )


def _compute_radii(
    bins: pd.DataFrame, centres: np.ndarray, span: Fraction
) -> np.ndarray:
    """Return each centre's smallest radius covering ``span`` of the rows, assuming even spacing within bins."""
    total_rows = int(bins.n.sum())
    last_ranks = bins.n.cumsum() - 1
    rank_width = max(math.floor(total_rows * span), 1) - 1
    ranks = np.column_stack([last_ranks - bins.n + 1, last_ranks]).ravel()

    def interpolate_x(rank: np.ndarray) -> np.ndarray:
        return np.interp(rank, ranks, bins[["low", "high"]].to_numpy().ravel())

    # The nearest rows form the window of consecutive ranks whose midpoint is closest to the centre.
    start_ranks = np.union1d(ranks, ranks - rank_width).clip(
        0, total_rows - 1 - rank_width
    )
    best_start = np.interp(
        centres,
        (interpolate_x(start_ranks) + interpolate_x(start_ranks + rank_width)) / 2,
        start_ranks,
    )
    candidates = np.array([np.floor(best_start), np.ceil(best_start)])
    return np.maximum(
        centres - interpolate_x(candidates),
        interpolate_x(candidates + rank_width) - centres,
    ).min(axis=0)


def _fit_local_regressions(
    bins: pd.DataFrame, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Evaluate a tricube-weighted linear fit at each centre, returning 0 where the total weight is zero."""
    starts, w, wu, wuu, wy, wuy = (
        bins[["start", "w", "wu", "wuu", "wy", "wuy"]].to_numpy().T
    )
    fitted = np.zeros(len(centres))
    for index, (centre, radius) in enumerate(zip(centres, radii)):
        distances = np.abs(centres - centre)
        kernel = (
            (1 - np.minimum(distances / radius, 1) ** 3) ** 3
            if radius > 0
            else 1.0 * (distances == 0)
        )
        if not (total_weight := kernel @ w):
            continue
        mean_x = kernel @ (w * (starts - centre) + wu) / total_weight
        mean_y = kernel @ wy / total_weight
        fitted[index] = mean_y
        if np.count_nonzero(kernel * w) > 1:
            offsets = starts - centre - mean_x
            covariance = kernel @ (offsets * (wy - mean_y * w) + wuy - mean_y * wu)
            fitted[index] -= (
                mean_x
                * covariance
                / (kernel @ (w * offsets**2 + 2 * offsets * wu + wuu))
            )
    return fitted
