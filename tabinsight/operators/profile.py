"""Whole-table statistics with one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tabinsight.functions.numeric import has_multiple_values
from tabinsight.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from tabinsight.operators.reshape import unpivot_numeric, nan_to_null, reindex

_TYPE_CATEGORIES = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (BooleanType, "boolean"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


def table_profile(frame: DataFrame) -> DataFrame:
    """Return each column's ordinal position, type category, and non-missing and missing counts in one scan."""
    non_null_counts = F.array(*[F.count(name) for name in frame.columns])
    counts_df = nan_to_null(frame).agg(
        F.count("*").alias("total_rows"), non_null_counts.alias("filled")
    )
    type_categories = [_get_type_category(field.dataType) for field in frame.schema]
    return counts_df.select(
        "total_rows", F.posexplode("filled").alias("at", "non_missing")
    ).select(
        F.get(F.lit(frame.columns), "at").alias("column_name"),
        (F.col("at") + 1).alias("ordinal"),
        F.get(F.lit(type_categories), "at").alias("kind"),
        "total_rows",
        "non_missing",
        (F.col("total_rows") - F.col("non_missing")).alias("missing"),
    )


def column_stats(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, sum, mean, sample standard deviation, min and max per column.

    All of these support partial aggregation, so this also runs on a stream. Empty input returns no rows.
    """
    counts = [
        F.count("value").alias("n"),
        F.count_if(F.isnull("value")).alias("missing"),
    ]
    return (
        unpivot_numeric(frame, columns).groupBy("column_name").agg(*counts, *_moments())
    )


def describe(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, sum, mean, sample standard deviation, min, max and exact quartiles per column."""
    stats_df = exact_quantiles(
        unpivot_numeric(frame, columns),
        "value",
        QUARTILES,
        ["column_name"],
        also=_moments(),
    )
    reindexed_df = reindex(stats_df, "column_name", columns).fillna(0, ["n", "total"])
    return reindexed_df.select(
        "column_name", "n", "total", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def percentile_estimates(
    frame: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact count ``n`` and an ``estimate`` (within 0.1% in rank) per column and ``pct``, in one scan."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = (
        unpivot_numeric(frame, columns)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            approximate_quantiles("value", probabilities).alias("estimates"),
        )
    )
    reindexed_df = reindex(estimates_df, "column_name", columns).fillna(0, ["n"])
    exploded_df = reindexed_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct")
    )
    return exploded_df.select(
        "column_name", "pct", "n", F.get("estimates", "at").alias("estimate")
    )


def shape_statistics(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute bias-corrected skewness and excess kurtosis per column. Both are 0 for a constant column."""
    n = F.count("value").cast("double")
    skewness = F.skewness("value") * F.sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * F.kurtosis("value") + 6) * (n - 1) / ((n - 2) * (n - 3))

    def guard(min_samples: int, statistic: Column) -> Column:
        return F.when(
            n >= min_samples,
            F.when(has_multiple_values("value"), statistic).otherwise(0.0),
        )

    stats_df = (
        unpivot_numeric(frame, columns)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            guard(3, skewness).alias("skewness"),
            guard(4, kurtosis).alias("kurtosis"),
        )
    )
    return reindex(stats_df, "column_name", columns).fillna(0, ["n"]).drop("ordinal")


def _moments() -> list[Column]:
    agg_funcs = {
        "total": F.sum,
        "mean": F.avg,
        "std": F.stddev_samp,
        "minimum": F.min,
        "maximum": F.max,
    }
    return [agg_func("value").alias(name) for name, agg_func in agg_funcs.items()]


def _get_type_category(data_type: DataType) -> str:
    return next(
        (
            category
            for types, category in _TYPE_CATEGORIES
            if isinstance(data_type, types)
        ),
        data_type.typeName(),
    )
