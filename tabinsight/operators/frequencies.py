"""Value counts and code books for label encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.categorical import map_labels
from tabinsight.functions.numeric import percent, format_percent
from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.ordering import number_summary_rows

# For up to this many codes, an inline expression is cheaper than a join.
MAX_INLINE_CODES = 16


def value_counts(
    frame: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` and minimum key ``first_row`` per ``column_name`` and non-null ``value`` (as a string)."""
    row_key = F.col(key[0]) if len(key) == 1 else F.struct(*key)
    strings_df = frame.select(
        row_key.alias("_row"), *[F.col(name).cast("string") for name in columns]
    )
    values_df = strings_df.unpivot(
        "_row", list(columns), "column_name", "value"
    ).filter(F.isnotnull("value"))
    return values_df.groupBy("column_name", "value").agg(
        F.count("*").alias("n"), F.min("_row").alias("first_row")
    )


def value_shares(
    frame: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return each value's count, percentage of the column's non-null rows, and 1-based frequency rank.

    Ties are broken by first appearance.
    """
    counts_df = value_counts(frame, columns, key)
    ranked_df = number_summary_rows(
        counts_df, [F.desc("n"), "first_row"], ["column_name"]
    )
    totals_df = ranked_df.groupBy("column_name").agg(F.sum("n").alias("filled"))
    return ranked_df.join(F.broadcast(totals_df), "column_name").select(
        "column_name",
        "value",
        "n",
        percent("n", "filled").alias("share_pct"),
        format_percent("n", "filled").alias("share_text"),
        (F.col("row_no") + 1).cast("int").alias("frequency_rank"),
    )


def code_book(
    frame: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return ``value_counts`` with a 0-based ``code`` for each column's values, assigned in code point order."""
    codes_df = number_summary_rows(
        value_counts(frame, columns, key), ["value"], ["column_name"], "code"
    )
    return codes_df.withColumn("code", F.col("code").cast("int"))


def with_appearance_order(counts_df: DataFrame) -> DataFrame:
    """Add a 0-based ``appearance_no`` to ``value_counts`` output, ordering each column's values by first appearance."""
    numbered_df = number_summary_rows(
        counts_df, ["first_row"], ["column_name"], "appearance_no"
    )
    return numbered_df.withColumn("appearance_no", F.col("appearance_no").cast("int"))


def label_encode(
    frame: DataFrame, code_book_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a code column for each input-to-output name pair in ``output_cols``. Values without a code map to null."""
    for column, output_col in output_cols.items():
        codes_df = (
            code_book_df.filter(F.col("column_name") == column)
            .select("value", "code")
            .toDF(column, output_col)
        )
        first_codes = codes_df.take(MAX_INLINE_CODES + 1)
        if 0 < len(first_codes) <= MAX_INLINE_CODES:
            frame = frame.withColumn(output_col, map_labels(column, dict(first_codes)))
        else:
            frame = (
                LookupTable(codes_df, [column])
                .attach(frame, "left")
                .select(*frame.columns, output_col)
            )
    return frame
