"""Distributed connected components using large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.runtime import checkpoint


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. The iteration count is logarithmic in the component size, and the edge
    count never grows. Adjacency lists are never materialized: only each node's minimum neighbour is computed.
    """
    endpoint_cols = df.columns
    edges_df = df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node > root")
    edges_df = checkpoint(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    # Checkpoint so the join uses a plain shuffle, where Spark can split a high-degree node's skewed partition.
    return checkpoint(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbours_df, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges_df.join(_get_min_neighbours(edges_df), "node")
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(is_upper) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
