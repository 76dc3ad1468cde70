"""Comparison of pay benchmarks between stored records and uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.operators.alignment import align_summaries, only_side
from tabinsight.operators.quantiles import exact_quantiles
from tabinsight.plans.salary.dataset import PAY

PEER_GROUP_KEYS = ("job_title", "experience_level", "expertise_level", "pay_year")


def compare_sources(stored_df: DataFrame, uploaded_df: DataFrame) -> DataFrame:
    """Compare record counts and exact median USD pay per peer group, with nulls where a source lacks the group.

    Inputs are not cleaned: outliers and duplicates are included, and a null title, level or year forms its own group.
    """
    sources = {"stored": stored_df, "uploaded": uploaded_df}
    aligned_df = align_summaries(
        {name: _aggregate_benchmarks(df, name) for name, df in sources.items()},
        ["peers"],
    )
    metric_cols = [
        f"{name}_{metric}" for metric in ("records", "median_usd") for name in sources
    ]
    difference = (F.col("uploaded_median_usd") - F.col("stored_median_usd")).alias(
        "difference_usd"
    )
    return aligned_df.select("peers.*", only_side(), *metric_cols, difference)


def _aggregate_benchmarks(df: DataFrame, source_name: str) -> DataFrame:
    keyed_df = df.select(F.struct(*PEER_GROUP_KEYS).alias("peers"), PAY)
    count_expr = F.count("*").alias(f"{source_name}_records")
    return exact_quantiles(
        keyed_df, PAY, {f"{source_name}_median_usd": 0.5}, ["peers"], [count_expr]
    ).drop("n")
