"""Column selection and reshaping between wide and long formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from tabinsight.functions.numeric import as_number
from tabinsight.sources.tables import create_literal_df


def numeric_columns(df: DataFrame, include_booleans: bool = False) -> list[str]:
    """Return the names of numeric, and optionally boolean, columns in schema order."""
    allowed_types = (NumericType, BooleanType) if include_booleans else NumericType
    return [
        field.name for field in df.schema if isinstance(field.dataType, allowed_types)
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in float_cols})


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. The filter is pushed down to the scan."""
    for key in keys:
        df = df.filter(F.isnotnull(key))
    return df


def unpivot_numeric(
    df: DataFrame,
    value_cols: Sequence[str],
    id_cols: Sequence[str] = (),
    variable_col: str = "column_name",
) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``id_cols``, the source column name and its ``value`` as a double."""
    numeric_df = df.select(
        *id_cols, *[as_number(column).alias(column) for column in value_cols]
    )
    return numeric_df.unpivot(list(id_cols), list(value_cols), variable_col, "value")


def reindex(summary_df: DataFrame, key: str, key_values: Sequence) -> DataFrame:
    """Conform a table with one row per key to an ordered list of keys, adding a 1-based ``ordinal``.

    Unlisted keys are dropped and missing keys get nulls. The filter limits the broadcast to the length
    of the list, and Spark pushes it down below the aggregation that produced the summary.
    """
    schema = f"`{key}` {summary_df.schema[key].dataType.simpleString()}, ordinal int"
    index_df = create_literal_df(
        summary_df.sparkSession, zip(key_values, range(1, len(key_values) + 1)), schema
    )
    return index_df.join(
        F.broadcast(summary_df.filter(F.col(key).isin(*key_values))), key, "left"
    )


def crosstab(
    df: DataFrame,
    row_key: str,
    pivot_col: str,
    aliases: Mapping,
    measure: Column | None = None,
) -> DataFrame:
    """Pivot ``pivot_col`` into one column per entry in ``aliases``, which maps values to output column names.

    Each cell is the sum of ``measure``, or the row count by default. Empty cells are null.
    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    amount = F.lit(1) if measure is None else measure
    pivot_aggs = [
        F.sum(F.when(F.col(pivot_col) == value, amount)).alias(name)
        for value, name in aliases.items()
    ]
    return drop_missing_keys(df, [row_key, pivot_col]).groupBy(row_key).agg(*pivot_aggs)
