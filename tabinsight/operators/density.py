"""Gaussian kernel density estimation.

Evaluating every row at every grid point would multiply the work by the number of points. Rows are instead
aggregated into bins much narrower than the bandwidth, with one weighted kernel centred on each bin's mean.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import as_number
from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.reshape import drop_missing_keys

GRID_POINTS = 200

_CELLS_PER_BANDWIDTH = 32
# Beyond this many bandwidths the kernel is below 1e-17 of its peak.
_KERNEL_CUTOFF = 9


def density_curve(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str] = (),
    cut: float = 3.0,
    num_points: int = GRID_POINTS,
) -> DataFrame:
    """Return the count ``n``, Scott's rule ``bandwidth`` and ``density`` at ``x`` per group and grid ``point``.

    Grid points are evenly spaced from ``cut`` bandwidths below the minimum to ``cut`` bandwidths above the
    maximum. Groups with fewer than two distinct values are omitted.
    """
    value = F.col("_value")
    bandwidth = F.col("bandwidth")
    start = F.col("_start")
    step = F.col("_step")
    values_df = drop_missing_keys(
        df.select(*group_cols, as_number(column).alias("_value")),
        [*group_cols, "_value"],
    )
    scott_bandwidth = F.stddev_samp(value) * F.pow(F.count("*"), -0.2)
    params_df = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.when(F.min(value) < F.max(value), scott_bandwidth).alias("bandwidth"),
        (F.min(value) - cut * scott_bandwidth).alias("_start"),
        (
            (F.max(value) - F.min(value) + 2 * cut * scott_bandwidth) / (num_points - 1)
        ).alias("_step"),
    )
    curve_params = LookupTable(params_df.filter(bandwidth > 0), group_cols)
    curve_cols = curve_params.table.columns

    bin_id = F.floor((value - start) / bandwidth * _CELLS_PER_BANDWIDTH).alias("_cell")
    bins = curve_params.attach(values_df).groupBy(*curve_cols, bin_id)
    bins = bins.agg(F.count("*").alias("_rows"), F.avg(value - start).alias("_offset"))

    offset = F.col("_offset")
    kernel_radius = _KERNEL_CUTOFF * bandwidth
    first_point = F.greatest(F.floor((offset - kernel_radius) / step), F.lit(0)).cast(
        "int"
    )
    last_point = F.least(
        F.ceil((offset + kernel_radius) / step), F.lit(num_points - 1)
    ).cast("int")
    distance = (F.col("point") * step - offset) / bandwidth
    exploded_df = bins.withColumn(
        "point", F.explode(F.sequence(first_point, last_point))
    )
    weights_df = exploded_df.select(
        *curve_cols,
        "point",
        (F.col("_rows") * F.exp(-distance * distance / 2)).alias("_mass"),
    )
    grid_df = curve_params.table.select(
        *curve_cols, F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))), F.lit(0.0)
    )

    density = F.sum("_mass") / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
    density_df = (
        weights_df.union(grid_df)
        .groupBy(*curve_cols, "point")
        .agg(density.alias("density"))
    )
    return density_df.select(
        *group_cols,
        "point",
        "n",
        "bandwidth",
        (start + F.col("point") * step).alias("x"),
        "density",
    )
