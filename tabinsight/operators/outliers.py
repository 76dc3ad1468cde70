"""Tukey's rule: values more than 1.5 interquartile ranges outside the quartiles are outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import as_number
from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from tabinsight.operators.reshape import drop_missing_keys

IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    """The quartiles and Tukey fences of a column. All are None if the column has no values."""

    column: str
    q1: float | None = None
    q3: float | None = None

    @classmethod
    def exact(cls, df: DataFrame, column: str) -> Fences:
        """Compute fences from the exact, interpolated quartiles."""
        quartiles = exact_quantiles(df, column, {"q1": 0.25, "q3": 0.75}).first()
        return cls(column, quartiles.q1, quartiles.q3)

    @classmethod
    def approximate(cls, df: DataFrame, column: str) -> Fences:
        """Compute fences in a single scan, using quartiles with at most 0.1% rank error."""
        return cls(
            column,
            *(df.agg(approximate_quantiles(column, [0.25, 0.75])).first()[0] or ()),
        )

    @property
    def lower(self) -> float | None:
        return (
            None if self.q1 is None else self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    @property
    def upper(self) -> float | None:
        return (
            None if self.q3 is None else self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    def keeps(self) -> Column:
        """Return a predicate matching values that are missing or within the fences (inclusive)."""
        value = as_number(self.column)
        return value.isNull() | value.between(F.lit(self.lower), F.lit(self.upper))


def drop_outliers(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is strictly outside the exact Tukey fences."""
    return df.filter(Fences.exact(df, column).keeps())


def box_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: ``n``, quartiles, whiskers and outlier count.

    A whisker ends at the farthest value within its fence, but never inside the box.
    """
    values_df = drop_missing_keys(
        df.select(*by, as_number(column).alias("_value")), [*by, "_value"]
    )
    joined_df = LookupTable(
        exact_quantiles(values_df, "_value", QUARTILES, by), by
    ).attach(values_df)
    value = F.col("_value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    within_upper_fence = value <= q3 + IQR_MULTIPLIER * (q3 - q1)
    within_lower_fence = value >= q1 - IQR_MULTIPLIER * (q3 - q1)
    return joined_df.groupBy(*by, "n", *QUARTILES).agg(
        F.least(F.min(F.when(within_lower_fence, value)), q1).alias("whisker_lo"),
        F.greatest(F.max(F.when(within_upper_fence, value)), q3).alias("whisker_hi"),
        F.count_if(~(within_upper_fence & within_lower_fence)).alias("outliers"),
    )
