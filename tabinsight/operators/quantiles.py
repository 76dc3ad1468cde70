"""Exact and approximate quantiles for groups of any size.

An exact quantile needs all of a group's distinct values in one task, which does not scale to large groups.
Quantile sketches therefore first narrow down an interval that must contain each target rank. Values outside
these intervals are then clamped to an interval bound, which preserves their order, and thus the quantiles,
while reducing cardinality. Every pass pre-aggregates, so the rows of a skewed group are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.draws import SEED
from tabinsight.functions.numeric import as_number, literal_doubles
from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.reshape import drop_missing_keys

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum number of values that one task ranks per group and quantile.
RANKED_VALUES = 200_000

_SIZE_SAMPLE = 400
_STEPS = 500
# A narrowed interval spans at most four sketch steps, plus up to half a step of error at each bound.
_SHRINK = 5 / _STEPS


def exact_quantiles(
    df: DataFrame,
    value: Column | str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's value count ``n`` and one quantile column per entry in ``levels``, e.g. ``{"q1": 0.25}``.

    The quantile at level p is linearly interpolated at position ``p * (n - 1)`` of the sorted values,
    and is null if the group has no values. ``also`` lists extra aggregates to compute in the same pass.
    """
    values_df = drop_missing_keys(df, by).withColumn("_value", as_number(value))
    values_df = _coarsen_large_groups(values_df, sorted(set(levels.values())), by)
    percentiles = F.percentile("_value", list(levels.values()))
    quantile_cols = [
        F.get(percentiles, index).alias(name) for index, name in enumerate(levels)
    ]
    return values_df.groupBy(*by).agg(
        F.count("_value").alias("n"), *quantile_cols, *also
    )


def approximate_quantiles(
    value: Column | str, levels: Sequence[float], rank_error: float = 0.001
) -> Column:
    """Aggregate a group into an array of quantiles: observed values with a rank error of at most ``rank_error * n``."""
    # Use twice the requested accuracy to allow for the error from merging many partial sketches.
    return F.percentile_approx(
        as_number(value), literal_doubles(levels), math.ceil(2 / rank_error)
    )


def _coarsen_large_groups(
    rows: DataFrame, levels: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Reduce ``_value`` to at most ``RANKED_VALUES`` distinct values per group and level, preserving the quantiles."""
    values_df = rows.select(*by, "_value").dropna()
    # Group sizes only determine the plan, so estimate them from a sample to avoid shuffling small groups.
    sample_fraction = min(_SIZE_SAMPLE / RANKED_VALUES, 1.0)
    sizes_df = (
        values_df.sample(sample_fraction, SEED)
        .groupBy(*by)
        .agg((F.count("*") / sample_fraction).alias("count"))
    )
    max_candidates = sizes_df.agg(F.max("count")).first()[0] or 0
    if max_candidates <= RANKED_VALUES:
        return rows
    large_groups = LookupTable(sizes_df.filter(f"count > {RANKED_VALUES}"), by)
    bound_names = [(f"_low{index}", f"_high{index}") for index in range(len(levels))]
    # All levels start with the same bounds, so the first pass builds a single sketch.
    lookup, bounds = large_groups, [(F.lit(-math.inf), F.lit(math.inf))] * len(levels)
    while max_candidates > RANKED_VALUES:
        bound_aggs = chain.from_iterable(
            _narrow_quantile_bounds(level, *pair) for level, pair in zip(levels, bounds)
        )
        lookup = LookupTable(
            lookup.attach(values_df)
            .groupBy(*by)
            .agg(*bound_aggs)
            .toDF(*by, *chain(*bound_names)),
            by,
        )
        bounds = [(F.col(low), F.col(high)) for low, high in bound_names]
        max_candidates *= _SHRINK

    value = F.col("_value")
    clamped_values = [
        F.when(value >= low, F.least(value, high)) for low, high in bounds
    ]
    min_bound = F.least(*chain(*bounds))
    coarsened_value = F.when(
        value.isNotNull(), F.coalesce(F.greatest(min_bound, *clamped_values), value)
    )
    return lookup.attach(rows, "left").withColumn("_value", coarsened_value)


def _narrow_quantile_bounds(
    level: float, low: Column, high: Column
) -> tuple[Column, Column]:
    """Return aggregates for tighter quantile bounds, using a sketch of the values within the current bounds."""
    value = F.col("_value")
    in_range_value = F.when((value > low) & (value < high), value)
    grid = literal_doubles(step / _STEPS for step in range(_STEPS + 1))
    sketch = F.percentile_approx(in_range_value, grid, 2 * _STEPS)
    rank = level * (F.count("*") - 1) + 1 - F.count_if(value <= low)
    steps_per_value = _STEPS / F.greatest(F.count(in_range_value), F.lit(1))
    # A margin of three ranks covers the two interpolated neighbours and the sketch's rounding.
    lower_step = F.least(F.floor((rank - 3) * steps_per_value) - 1, F.lit(_STEPS))
    upper_step = F.greatest(F.ceil((rank + 3) * steps_per_value) + 1, F.lit(0))
    return (
        F.coalesce(F.get(sketch, lower_step.try_cast("int")), F.min(low)),
        F.coalesce(F.get(sketch, upper_step.try_cast("int")), F.max(high)),
    )
