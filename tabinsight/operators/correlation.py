"""Pearson correlations over pairwise-complete observations.

MLlib's ``Correlation`` cannot drop missing values pairwise, and one ``corr`` aggregate per pair overwhelms
code generation. Instead, each task uses NumPy to reduce its partition to one row of moments per pair, and
Spark merges the partial results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.functions.numeric import has_multiple_values
from tabinsight.sources.tables import create_literal_df

_MOMENTS = ("i", "j", "n", "mean_x", "mean_y", "xx", "yy", "xy")


def correlation_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``r`` for every ordered pair ``col_a``, ``col_b``; ``r`` is null if either is constant."""
    numeric_df = frame.select(*[F.col(column).cast("double") for column in columns])
    moments_df = numeric_df.mapInArrow(
        _compute_pair_moments, ", ".join(f"{name} double" for name in _MOMENTS)
    )

    n = F.col("n")
    pair_window = Window.partitionBy("i", "j")
    dx, dy = (
        F.col(mean)
        - F.sum(n * F.col(mean)).over(pair_window) / F.sum(n).over(pair_window)
        for mean in ("mean_x", "mean_y")
    )
    centred_df = moments_df.withColumns(
        {
            "between_xx": n * dx * dx,
            "between_yy": n * dy * dy,
            "between_xy": n * dx * dy,
        }
    )
    xx, yy, xy = (F.sum(name) + F.sum(f"between_{name}") for name in ("xx", "yy", "xy"))
    both_vary = ((F.max("xx") > 0) | has_multiple_values("mean_x")) & (
        (F.max("yy") > 0) | has_multiple_values("mean_y")
    )
    r = F.when(both_vary, F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)))
    correlations_df = centred_df.groupBy("i", "j").agg(
        F.sum(n).cast("bigint").alias("n"),
        F.when(F.abs(r) > 1, F.signum(r)).otherwise(r).alias("r"),
    )

    column_pairs = [
        (a, b, min(i, j), max(i, j))
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    pairs_df = create_literal_df(
        frame.sparkSession,
        column_pairs,
        "col_a string, col_b string, i double, j double",
    )
    return (
        pairs_df.join(F.broadcast(correlations_df), ["i", "j"], "left")
        .fillna(0, ["n"])
        .drop("i", "j")
    )


def _compute_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments per pair, shifting by the pair's first point to avoid catastrophic cancellation."""
    origins, sums = {}, {}
    for batch in batches:
        values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        valid_masks = [~np.isnan(column) for column in values]
        for i, j in combinations_with_replacement(range(len(values)), 2):
            both_valid = valid_masks[i] & valid_masks[j]
            x, y = values[i][both_valid], values[j][both_valid]
            if len(x):
                origin_x, origin_y = origins.setdefault((i, j), (x[0], y[0]))
                x, y = x - origin_x, y - origin_y
                sums[i, j] = sums.get((i, j), 0) + np.array(
                    [len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y]
                )
    rows = [
        (
            *pair,
            n,
            origins[pair][0] + x / n,
            origins[pair][1] + y / n,
            xx - x * x / n,
            yy - y * y / n,
            xy - x * y / n,
        )
        for pair, (n, x, y, xx, yy, xy) in sums.items()
    ]
    if rows:
        yield pa.record_batch(list(np.array(rows).T), names=_MOMENTS)
