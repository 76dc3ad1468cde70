"""Row numbers and running totals without a window over a whole table or a whole group.

A window processes each group in a single task. Here the rows are instead range-partitioned into sorted slices
of roughly equal size and processed per slice. The cross-slice window reads only one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.reshape import drop_missing_keys
from tabinsight.runtime import checkpoint

SLICE_COL = "_slice"
POSITION_COL = "_place"


def sort_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort by ``by`` and ``order_by``, which together must uniquely identify a row.

    Adds ``SLICE_COL`` and ``POSITION_COL``; both increase in sort order, and positions are consecutive within a slice.
    Partition boundaries are sampled, so the result is checkpointed to keep them consistent across reads.
    """
    sorted_df = (
        drop_missing_keys(df, by)
        .repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
    )
    return checkpoint(
        sorted_df.withColumns(
            {
                SLICE_COL: F.spark_partition_id(),
                POSITION_COL: F.monotonically_increasing_id(),
            }
        )
    )


def repartition_by_slice(sorted_df: DataFrame) -> DataFrame:
    """Repartition ``sort_into_slices`` output by slice ID, so a window does not hash several slices to one task."""
    return sorted_df.repartitionById(
        max(sorted_df.rdd.getNumPartitions(), 1), SLICE_COL
    )


def within_slice_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over a group's rows within one slice."""
    return Window.partitionBy(*by, SLICE_COL).orderBy(POSITION_COL)


def cross_slice_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over a group's slice summaries (at most one row per shuffle partition)."""
    return Window.partitionBy(*by).orderBy(SLICE_COL)


def sum_preceding(column: str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of the window, returning 0 for the first row."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "row_no",
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number per group. If ``size`` is set, add the group's row count under that name."""
    sorted_df = sort_into_slices(df, order_by, by)
    slices_df = sorted_df.groupBy(*by, SLICE_COL).agg(
        F.count("*").alias("_rows"), F.min(POSITION_COL).alias("_first")
    )
    offsets_df = slices_df.select(
        *by,
        SLICE_COL,
        (sum_preceding("_rows", cross_slice_window(by)) - F.col("_first")).alias(
            "_offset"
        ),
        *([F.sum("_rows").over(Window.partitionBy(*by)).alias(size)] if size else []),
    )
    joined_df = LookupTable(offsets_df, [*by, SLICE_COL]).attach(sorted_df)
    return joined_df.select(
        *df.columns,
        (F.col(POSITION_COL) + F.col("_offset")).alias(name),
        *([size] if size else []),
    )


def number_summary_rows(
    summary_df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Number a typically small aggregate with a plain window, falling back to ``number_rows`` if it is large."""
    row_number = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("bigint")
        - 1
    )
    lookup = LookupTable(drop_missing_keys(summary_df, by), by)
    if lookup.is_small:
        return lookup.table.coalesce(1).withColumn(name, row_number)
    return number_rows(lookup.table, order_by, by, name)


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order with a zero-based ``row_no``, avoiding a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order_by)) - 1
    )
