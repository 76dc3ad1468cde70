"""Visitor behaviour analysis: page visits and session metric distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.categorical import map_labels
from tabinsight.operators.frequencies import value_shares
from tabinsight.operators.histograms import histogram, scatter_density
from tabinsight.operators.outliers import box_stats
from tabinsight.operators.reshape import unpivot_numeric, nan_to_null, reindex
from tabinsight.plans.sessions.columns import NUMERIC_COLUMNS, OUTCOMES, PAGE_COUNTS


def page_visits(sessions: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per session and ``page_type``, with ``visit_count`` and ``id_columns``."""
    wide_df = nan_to_null(sessions.select(*id_columns, *PAGE_COUNTS))
    return wide_df.unpivot(
        list(id_columns), list(PAGE_COUNTS), "page_type", "visit_count"
    )


def visits_by_outcome(sessions: DataFrame) -> DataFrame:
    """Compute total visits per page type, plus totals and means by purchase outcome."""
    visits = F.col("visit_count")
    no_purchase_visits = F.when(~F.col("revenue"), visits)
    purchase_visits = F.when(F.col("revenue"), visits)
    sum_inputs = {
        "total_visits": visits,
        "visits_no_purchase": no_purchase_visits,
        "visits_purchase": purchase_visits,
    }
    totals = (
        page_visits(sessions, ["revenue"])
        .groupBy("page_type")
        .agg(
            *[F.sum(expr).alias(name) for name, expr in sum_inputs.items()],
            F.avg(no_purchase_visits).alias("mean_no_purchase"),
            F.avg(purchase_visits).alias("mean_purchase"),
        )
    )
    return (
        reindex(totals, "page_type", PAGE_COUNTS)
        .drop("ordinal")
        .fillna(0, list(sum_inputs))
    )


def page_value_boxes(sessions: DataFrame) -> DataFrame:
    """Compute box plot statistics of page value for the sessions that visited each page type."""
    visited = page_visits(sessions, ["page_values"]).filter(F.col("visit_count") > 0)
    return box_stats(visited, "page_values", ["page_type"])


def exit_rate_grid(sessions: DataFrame) -> DataFrame:
    """Compute a 2D histogram of visit count against exit rate for each page type."""
    bin_counts = scatter_density(
        page_visits(sessions, ["exit_rates"]),
        "visit_count",
        "exit_rates",
        ["page_type"],
    )
    return bin_counts.toDF(
        "page_type", "count_bin", "exit_bin", "count_lo", "exit_lo", "sessions"
    )


def histograms(sessions: DataFrame) -> DataFrame:
    """Compute a 30-bin histogram for each numeric column."""
    return histogram(
        unpivot_numeric(sessions, NUMERIC_COLUMNS), "value", ["column_name"]
    )


def segment_shares(sessions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute count, share and frequency rank per outcome, visitor type and traffic type; ``key`` orders rows."""
    labelled = sessions.withColumn("revenue", map_labels("revenue", OUTCOMES))
    shares = value_shares(labelled, ["revenue", "visitor_type", "traffic_type"], key)
    return shares.withColumnsRenamed({"value": "label", "n": "sessions"})
