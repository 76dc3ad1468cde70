"""Equal-width bin counts for histograms and scatter plots.

One scan finds the ranges and a second one counts, so only bin counts are ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import (
    as_number,
    bin_edge,
    bin_index,
    has_multiple_values,
)
from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.quantiles import exact_quantiles
from tabinsight.operators.reshape import drop_missing_keys

DEFAULT_BINS = 30


def histogram(
    df: DataFrame, column: str, group_cols: Sequence[str] = (), bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return the edges and count ``n`` of every ``bin``, including empty bins, for each group that has values."""
    values_df = drop_missing_keys(
        df.select(*group_cols, as_number(column).alias("x")), [*group_cols, "x"]
    )
    ranges = LookupTable(
        values_df.groupBy(*group_cols).agg(*_axis_bounds("x")).dropna(), group_cols
    )
    axis = (F.col("x_min"), F.col("x_max"), bins)
    binned_df = ranges.attach(values_df).withColumns(
        {"bin": bin_index(F.col("x"), *axis), "n": F.lit(1)}
    )
    all_bins_df = ranges.table.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    counts_df = (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(*group_cols, "x_min", "x_max", "bin")
        .agg(F.count("n").alias("n"))
    )
    edges = [
        bin_edge(F.col("bin"), *axis).alias("bin_lo"),
        bin_edge(F.col("bin") + 1, *axis).alias("bin_hi"),
    ]
    return counts_df.select(*group_cols, "bin", *edges, "n")


def choose_bin_count(df: DataFrame, column: str) -> int:
    """Choose the number of bins using the Freedman-Diaconis rule.

    The result is clamped between Sturges' bin count and twice the square root of n.
    """
    stats = exact_quantiles(
        df, column, {"low": 0.0, "q1": 0.25, "q3": 0.75, "high": 1.0}
    ).first()
    if stats.low == stats.high:
        return 1
    iqr = stats.q3 - stats.q1
    fd_bins = (
        (stats.high - stats.low) * stats.n ** (1 / 3) / (2 * iqr) if iqr else math.inf
    )
    return math.ceil(max(math.log2(stats.n) + 1, min(fd_bins, 2 * math.sqrt(stats.n))))


def scatter_density(
    df: DataFrame,
    x: str,
    y: str,
    group_cols: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
    upper_edges: bool = False,
) -> DataFrame:
    """Return a 2D histogram: the count ``n``, lower edges and optionally upper edges of each non-empty bin."""
    points_df = df.select(*group_cols, as_number(x).alias("x"), as_number(y).alias("y"))
    points_df = drop_missing_keys(points_df, points_df.columns)
    ranges = LookupTable(
        points_df.groupBy(*group_cols).agg(*_axis_bounds("x"), *_axis_bounds("y")),
        group_cols,
    )
    axes = {
        name: (F.col(f"{name}_min"), F.col(f"{name}_max"), bins) for name in ("x", "y")
    }
    bin_indices = [
        bin_index(F.col(name), *axis).alias(f"{name}_bin")
        for name, axis in axes.items()
    ]
    edges = [
        bin_edge(F.col(f"{name}_bin") + offset, *axis).alias(f"{name}_{suffix}")
        for name, axis in axes.items()
        for offset, suffix in enumerate(("lo", "hi") if upper_edges else ("lo",))
    ]
    counts_df = (
        ranges.attach(points_df)
        .groupBy(*ranges.table.columns, *bin_indices)
        .agg(F.count("*").alias("n"))
    )
    return counts_df.select(*group_cols, "x_bin", "y_bin", *edges, "n")


def _axis_bounds(axis: str) -> list[Column]:
    """Return min and max aggregates for an axis. A constant column gets a range of width 1 around its value."""
    margin = F.when(has_multiple_values(axis), 0.0).otherwise(0.5)
    return [
        (F.min(axis) - margin).alias(f"{axis}_min"),
        (F.max(axis) + margin).alias(f"{axis}_max"),
    ]
