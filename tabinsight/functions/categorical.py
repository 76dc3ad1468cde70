"""Column expressions for categorical data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabinsight.functions.numeric import as_column


def map_labels(value: Column | str, labels: Mapping) -> Column:
    """Look up the value in ``labels``, returning null for unmapped values."""
    return F.try_element_at(
        F.create_map(*[F.lit(part) for entry in labels.items() for part in entry]),
        value,
    )


def null_outside_domain(value: Column | str, domain: Sequence) -> Column:
    """Replace values that are not in ``domain`` with null."""
    column = as_column(value)
    return F.when(column.isin(*domain), column)


def one_hot_encode(value: Column | str, categories: Sequence[str]) -> list[Column]:
    """Return one 0/1 indicator column per category. Null and unknown values encode as all zeros."""
    column = as_column(value)
    return [column.eqNullSafe(category).cast("int") for category in categories]
