"""Arithmetic that treats NaN as missing and never fails on a zero denominator."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Return a ``Column`` for a column name or expression."""
    return F.col(value) if isinstance(value, str) else value


def as_number(value: Column | str) -> Column:
    """Cast the value to double. Booleans become 0 or 1, and NaN becomes null."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def literal_doubles(values: Iterable[float]) -> Column:
    """Build a constant array of doubles from one string literal, as ``lit`` would create an expression per element."""
    return F.split(F.lit(" ".join(repr(float(value)) for value in values)), " ").cast(
        "array<double>"
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero or null."""
    return F.try_divide(100.0 * as_column(numerator), as_column(denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if undefined, following the convention for classification metrics."""
    return F.coalesce(
        F.try_divide(as_column(numerator), as_column(denominator)), F.lit(0.0)
    )


def format_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Format the ratio of two counts as a percentage such as ``15.0%``, rounding half to even.

    Uses decimal division because a double cannot distinguish an exact rounding tie from a nearby value.
    """
    decimal_type = "decimal(19, 0)"
    percentage = F.try_divide(
        (as_column(numerator) * 100).cast(decimal_type),
        as_column(denominator).cast(decimal_type),
    )
    return F.concat(F.bround(percentage, 1).cast("string"), F.lit("%"))


def above(value: Column | str, threshold: float) -> Column:
    """Return 1 if the value is strictly above the threshold, else 0. Missing values give 0."""
    return F.when(as_number(value) > threshold, 1).otherwise(0)


def threshold_flag(value: Column | str, threshold: float | None) -> Column:
    """Return 1 if the value is at or above the threshold, else 0. Missing values give 0."""
    return F.when(as_number(value) >= F.lit(threshold), 1).otherwise(0)


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct value.

    Compares min and max because merging partial variances of a constant column can give a result just above 0.
    """
    return F.min(value) < F.max(value)


def bin_index(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the index of the value's equal-width bin between ``low`` and ``high``. The last bin includes ``high``."""
    return F.least(
        F.floor((value - low) * num_bins / (high - low)), F.lit(num_bins - 1)
    ).cast("int")


def bin_edge(index: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the lower edge of the bin with the given index."""
    return low + index * (high - low) / num_bins
