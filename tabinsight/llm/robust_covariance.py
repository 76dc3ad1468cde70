"""Minimum covariance determinant (MCD) estimation per stratum, in Spark SQL (Rousseeuw and Van Driessen 1999).

The estimate is the mean and covariance of the most concentrated half of the points, so it tolerates up to 50%
outliers in a stratum. A concentration step (C-step) refits on the half nearest to the current estimate. During the
search, points are aggregated into narrow distance bins (``shell``) and the half is selected from the bin sums in a
single pass. The final step uses the exact nearest half. A large stratum's points are never sorted or collected, and
all strata are fitted in the same passes. For nested strata, each estimate is shrunk towards its parent's, with
stronger shrinkage for strata with fewer points.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.ordering import sum_preceding
from tabinsight.operators.quantiles import exact_quantiles
from tabinsight.runtime import checkpoint

# An estimate has converged once a C-step reduces its log determinant by no more than this.
TOLERANCE = 0.01
REWEIGHTING_LEVEL = 0.975

_SHELLS_PER_E_FOLD = 16
_MEDIAN_DIGITS = 2
_ESTIMATES_PER_TASK = 50
_ESTIMATE_FIELDS = ("points", "centre", "covariance")


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    if half <= 0:
        return 0.0
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` to four decimal places."""
    return (
        bisect_left(
            range(10**7),
            probability,
            key=lambda step: chi_square_cdf(step / 10**4, dof),
        )
        / 10**4
    )


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for the columns named in ``noise``.

    ``noise`` maps each column to its standard error of measurement. The squared error is added to the column's
    variance, which also keeps the covariance invertible when most points have the same value.
    """

    noise: Mapping[str, float]

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate ``centre``, ``precision`` (row-major inverse covariance) and covariance ``log_det`` per ``stratum``.

        ``points`` should be materialised, with each row listing its nested ``strata`` from coarsest to finest. C-steps
        run from two initial estimates, the median and the mean. The result with the lower determinant is selected and
        then refitted on all of its inliers.
        """
        hierarchy = (
            points.select("strata")
            .distinct()
            .select("strata", F.posexplode("strata").alias("depth", "stratum"))
        )
        stratum_paths = checkpoint(
            hierarchy.selectExpr(
                "stratum", "slice(strata, 1, depth + 1) AS strata"
            ).distinct()
        )
        points = points.select(F.explode("strata").alias("stratum"), *self.noise)

        active = LookupTable(self._starts(points), ["stratum"])
        iterations = []
        while active.size or not iterations:
            num_partitions = 1 + active.size // _ESTIMATES_PER_TASK
            iterations.append(
                checkpoint(
                    self._concentrated(active.attach(points)).coalesce(num_partitions)
                )
            )
            improved = iterations[-1].filter(
                F.col("before") - F.col("log_det") > TOLERANCE
            )
            active = LookupTable(improved.select(active.table.columns), ["stratum"])
        best = F.min_by(
            F.struct("centre", "precision"), F.struct(F.round("log_det", 9), "start")
        ).alias("best")
        best_estimates = (
            reduce(DataFrame.union, iterations)
            .groupBy("stratum")
            .agg(best)
            .select("stratum", "best.*")
        )
        raw_estimates = self._nearest_half(
            LookupTable(best_estimates, ["stratum"]).attach(points)
        )
        shrunk_estimates = LookupTable(
            self._shrunk(raw_estimates, stratum_paths), ["stratum"]
        )
        inliers = shrunk_estimates.attach(points).filter(
            self.squared_distance() <= self.cutoff(REWEIGHTING_LEVEL)
        )
        refitted = self._estimates(
            inliers.groupBy("stratum").agg(*self._sums()), REWEIGHTING_LEVEL
        )
        return self._shrunk(refitted, stratum_paths)

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance. Rows must have both the feature and the estimate columns."""
        offsets = [
            f"({name} - centre[{index}])" for index, name in enumerate(self.noise)
        ]
        terms = [
            f"{1 if i == j else 2} * precision[{i * len(offsets) + j}] * {offsets[i]} * {offsets[j]}"
            for i, j in combinations_with_replacement(range(len(offsets)), 2)
        ]
        return F.abs(F.expr(" + ".join(terms)))

    def cutoff(self, level: float) -> float:
        """Return the squared distance threshold that covers the fraction ``level`` of normally distributed points."""
        return chi_square_quantile(level, len(self.noise))

    def _moments(self) -> dict[str, str]:
        names = list(self.noise)
        pairs = combinations_with_replacement(range(len(names)), 2)
        first_moments = {f"sum_{index}": name for index, name in enumerate(names)}
        return {
            "points": "1D",
            **first_moments,
            **{f"sum_{i}_{j}": f"{names[i]} * {names[j]}" for i, j in pairs},
        }

    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments().items()
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates: the empirical mean and covariance, and the median with noise-only covariance."""
        # Rounding limits the distinct values that the median aggregate buffers, regardless of the row count.
        medians = ", ".join(
            f"median(rint({name} * 1e{_MEDIAN_DIGITS})) / 1e{_MEDIAN_DIGITS}"
            for name in self.noise
        )
        sums = points.groupBy("stratum").agg(
            *self._sums(), F.expr(f"array({medians}) AS medians")
        )
        diagonal = ", ".join(
            f"{(a == b) / self.noise[a] ** 2}D"
            for a, b in product(self.noise, repeat=2)
        )
        median_start = (
            f"struct(0 AS start, medians AS centre, array({diagonal}) AS precision)"
        )
        starts = f"inline(array({median_start}, struct(1 AS start, centre, precision)))"
        return self._inverted(self._estimates(sums, 1.0)).selectExpr(
            "stratum", starts, "double('inf') AS log_det"
        )

    def _concentrated(self, points: DataFrame) -> DataFrame:
        """Run one approximate C-step. The distance bin at the halfway point gets a fractional weight."""
        distance_bin = F.floor(
            _SHELLS_PER_E_FOLD * F.log(self.squared_distance() + 0.01)
        ).alias("shell")
        bins = points.groupBy(
            "stratum", "start", F.col("log_det").alias("before"), distance_bin
        ).agg(*self._sums())
        group_cols = ["stratum", "start", "before"]
        with_counts = bins.withColumn(
            "n", F.sum("points").over(Window.partitionBy(group_cols))
        )
        return self._inverted(self._half(with_counts, group_cols))

    def _nearest_half(self, points: DataFrame) -> DataFrame:
        """Run one exact C-step. Points tied at the median distance, up to rounding, share the remaining weight."""
        distances = checkpoint(
            points.select(
                "stratum", self.squared_distance().cast("float").alias("d"), *self.noise
            )
        )
        medians = LookupTable(
            exact_quantiles(distances, "d", {"median": 0.5}, ["stratum"]), ["stratum"]
        )
        nearest = medians.attach(distances).filter("d <= median")
        return self._half(
            nearest.groupBy("stratum", "n", F.expr("d = median AS shell")).agg(
                *self._sums()
            ),
            ["stratum"],
        )

    def _half(self, bins: DataFrame, group_cols: list[str]) -> DataFrame:
        """Fit an estimate on the nearest distance bins that cover half of each group's ``n`` points."""
        remaining = F.ceil(F.col("n") / 2) - sum_preceding(
            "points", Window.partitionBy(group_cols).orderBy("shell")
        )
        nearest_bins = bins.withColumn(
            "part", F.least(remaining / F.col("points"), F.lit(1.0))
        ).filter("part > 0")
        sums = [F.expr(f"sum(part * {name}) AS {name}") for name in self._moments()]
        return self._estimates(nearest_bins.groupBy(group_cols).agg(*sums), 0.5)

    def _shrunk(self, estimates: DataFrame, stratum_paths: DataFrame) -> DataFrame:
        """Shrink each estimate towards its parent's.

        The parent's weight is the minimum sample size: one for the centre, and dimensions + 1 for the covariance.
        """

        def shrink(parent: Column, child: Column) -> Column:
            def blend_field(field: str, weight: int) -> Column:
                return F.zip_with(
                    child[field],
                    parent[field],
                    lambda x, y: x + (y - x) * weight / (child.points + weight),
                )

            covariance = blend_field("covariance", len(self.noise) + 1)
            return child.withField("centre", blend_field("centre", 1)).withField(
                "covariance", covariance
            )

        ancestors = stratum_paths.select(
            F.col("stratum").alias("heir"),
            F.posexplode("strata").alias("depth", "stratum"),
        )
        joined = LookupTable(
            estimates.select("stratum", *_ESTIMATE_FIELDS), ["stratum"]
        ).attach(ancestors)
        path_estimates = joined.groupBy("heir").agg(
            F.sort_array(F.collect_list(F.struct("depth", *_ESTIMATE_FIELDS))).alias(
                "line"
            )
        )
        # The first estimate can seed the aggregation because shrinking it towards itself is a no-op.
        shrunk = F.inline(F.array(F.aggregate("line", F.get("line", 0), shrink)))
        return self._inverted(
            path_estimates.select(F.col("heir").alias("stratum"), shrunk)
        ).drop("depth", "points")

    def _estimates(self, sums: DataFrame, fraction: float) -> DataFrame:
        """Compute estimates from sums over the nearest ``fraction`` of points, with a consistency correction."""
        num_dims = len(self.noise)
        noise = list(self.noise.values())
        correction = (
            fraction / chi_square_cdf(self.cutoff(fraction), num_dims + 2)
            if fraction < 1
            else 1.0
        )
        covariance = ", ".join(
            f"{correction}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / points) / points"
            + f" + {noise[i] ** 2}D" * (i == j)
            for i, j in product(range(num_dims), repeat=2)
        )
        centre = ", ".join(f"sum_{index} / points" for index in range(num_dims))
        estimates = sums.selectExpr(
            "*", f"array({centre}) AS centre", f"array({covariance}) AS covariance"
        )
        return estimates.drop(*self._moments().keys() - {"points"})

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        swept = estimates.selectExpr(
            "*", f"{_sweep_operator_sql('covariance', len(self.noise))} AS swept"
        )
        return swept.selectExpr(
            "*", "transform(swept.cells, x -> -x) AS precision", "swept.log_det"
        ).drop("swept")


def _sweep_operator_sql(matrix: str, size: int) -> str:
    """Build SQL that sweeps every pivot of a positive definite matrix to get its negated inverse and log determinant."""
    pivot = f"m.cells[k * {size + 1}]"
    cell = f"""CASE
        WHEN i = k * {size + 1} THEN -1 / x
        WHEN i DIV {size} = k OR i % {size} = k THEN x / {pivot}
        ELSE x - m.cells[i - i % {size} + k] * m.cells[k * {size} + i % {size}] / {pivot}
    END"""
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', {matrix}, 'log_det', 0D),
        (m, k) -> named_struct('cells', transform(m.cells, (x, i) -> {cell}), 'log_det', m.log_det + ln({pivot}))
    )"""
