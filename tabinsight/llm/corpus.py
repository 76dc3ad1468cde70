"""Helpers for reading corpus tables and joining filter results and text edits back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.llm.sieve import attach_sparse
from tabinsight.operators.lookup import LookupTable, unique_column_name
from tabinsight.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table as stored."""
    return spark.read.parquet(table_path(data_dir, table_name))


def document_key(*extra_cols: Column | str) -> Column:
    """Build a key that identifies a document even if its id is null or non-unique. Only duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("digest"))


def column_ddl(df: DataFrame, column: str) -> str:
    """Return a column's DDL definition, for the output schema of tasks that pass it through."""
    return f"{column} {df.schema[column].dataType.simpleString()}"


def filter_by_keys(
    documents: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``"semi"`` or ``"anti"`` join of ``join_key`` on the single column of ``keys_df``."""
    key_col = unique_column_name("_key", documents)
    return attach_sparse(
        LookupTable(keys_df.toDF(key_col), [key_col]),
        documents.withColumn(key_col, join_key),
        how,
    ).drop(key_col)


def apply_text_edits(
    documents: DataFrame,
    join_key: Column,
    edits: DataFrame,
    edit_fn: Callable[[Column], Column],
    stays: Callable[[Column], Column] = F.isnotnull,
    per_group: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``edit_fn(value)`` where ``join_key`` matches a ``(key, value)`` row in ``edits``.

    Matched documents are dropped unless ``stays(value)`` is true, so one join handles both editing and filtering.
    Other rows and columns are unchanged, except that ``n_chars`` is recomputed when the text changes. Set
    ``per_group`` when the keys identify large groups that mostly have edits, rather than a few individual documents.
    """
    key_col, edit_col, text_col = (
        unique_column_name(column, documents) for column in ("_key", "_edit", "_text")
    )
    lookup = LookupTable(edits.toDF(key_col, edit_col), [key_col])
    keyed_df = documents.withColumn(key_col, join_key)
    joined_df = (
        lookup.attach(keyed_df, "left")
        if per_group
        else attach_sparse(lookup, keyed_df, "left")
    )
    filtered_df = joined_df.filter(F.isnull(edit_col) | stays(F.col(edit_col)))
    edited_df = filtered_df.withColumn(
        text_col,
        F.when(F.isnull(edit_col), F.col("text")).otherwise(edit_fn(F.col(edit_col))),
    )
    if "n_chars" in documents.columns:
        n_chars = F.when(
            F.col(text_col) != F.col("text"), F.length(text_col)
        ).otherwise(F.col("n_chars"))
        edited_df = edited_df.withColumn("n_chars", n_chars)
    return edited_df.withColumn("text", F.col(text_col)).drop(
        key_col, edit_col, text_col
    )
