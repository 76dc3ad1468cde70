"""Euclidean k-nearest-neighbour search that avoids an all-pairs comparison.

1. Exclude excess duplicates of each vector, since their neighbours are simply other duplicates.
2. Partition the remaining rows into cells of roughly equal size using a k-d tree index.
3. Find each row's neighbours within its cell to get an upper bound on the true neighbour distances.
4. Search only the other cells within that bound, and keep the top k candidates overall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.functions.matrices import to_list_array, to_matrix
from tabinsight.operators.cell_index import CellIndex, QueryHandler
from tabinsight.operators.kdtree import BlockIndex, KdTree, find_nearest_points
from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint

EXACT = 1.0
# Halving the search radius keeps every distance within twice the true one, and nearly all of them exact.
APPROXIMATE = 0.5

# Small tables are split into a few cells for parallelism; large tables are split to limit cell size.
MIN_CELL_ROWS, MAX_CELL_ROWS = 2_000, 100_000
# Queries against a cell are processed in batches of this size, one task per batch.
LOT_ROWS = 200_000

_FEW_CELLS = 16
# Number of query rows per batch when searching within a cell.
_ANSWERED_ROWS = 20_000
_FOUND = "id bigint, neighbour_id array<bigint>, distance array<double>"


def nearest_neighbours(
    df: DataFrame, key: str, vector: str, count: int, reach: float = EXACT
) -> DataFrame:
    """Return the ``count`` nearest other rows for each row: ``neighbour_rank``, ``neighbour_id``, ``distance``.

    ``key`` must be a unique integer column and ``vector`` an array of finite doubles. A ``reach`` below 1
    scales down the search radius: the returned distances are still computed exactly, and are at most
    ``1 / reach`` times those of the exact neighbours.
    """
    rows = df.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    # Spark also applies the row_number limit before the shuffle, so a hot vector does not cause skew.
    # Sorting by a hash first avoids nearly all array comparisons.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    )
    points = checkpoint(
        rows.withColumn("copy_no", duplicate_rank).filter(F.col("copy_no") <= count + 1)
    )
    size, max_copies = points.agg(F.count("*"), F.max("copy_no")).first()

    neighbours_df = _search_neighbours(points.drop("copy_no"), size, count, reach)
    if max_copies == count + 1:
        neighbours_df = neighbours_df.unionByName(
            _get_duplicate_neighbours(rows, points, count)
        )
    return neighbours_df.select(
        F.col("id").alias(key), "neighbour_rank", "neighbour_id", "distance"
    )


def _get_duplicate_neighbours(
    rows: DataFrame, points: DataFrame, count: int
) -> DataFrame:
    """Return neighbours for the excluded duplicates: the lowest-id rows with the same vector, at distance 0."""
    ids_by_vector_df = points.groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    duplicate_lookup = LookupTable(
        ids_by_vector_df.filter(F.size("ids") > count), ["vector"]
    )
    duplicates_df = duplicate_lookup.attach(rows).filter(
        F.col("id") > F.get("ids", count)
    )
    exploded_df = duplicates_df.select(
        "id", F.posexplode(F.slice("ids", 1, count)).alias("at", "neighbour_id")
    )
    return exploded_df.withColumns(
        {"neighbour_rank": F.col("at") + 1, "distance": F.lit(0.0)}
    ).drop("at")


def _search_neighbours(
    points: DataFrame, size: int, count: int, reach: float
) -> DataFrame:
    """Search each point's own cell and nearby cells, and keep the ``count`` nearest candidates.

    Exact search returns the same neighbours for any index; approximate search may miss a few, depending on the index.
    """
    num_cells = max(
        math.ceil(size / MAX_CELL_ROWS), min(size // MIN_CELL_ROWS, _FEW_CELLS), 1
    )
    index, indexed_df = CellIndex.build(
        points, size, num_cells, MAX_CELL_ROWS, LOT_ROWS
    )
    top_tree = index.top

    def search_cell(residents: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_local_cell(residents, top_tree, count, reach)

    local_schema = f"{_FOUND}, vector array<double>, cell bigint, radius double, to_visit array<bigint>"
    local_df = checkpoint(
        indexed_df.repartition(num_cells, "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, local_schema)
    )
    results_df = local_df.select("id", "neighbour_id", "distance")

    if num_cells > 1:
        nearby_cells_df = local_df.select(
            "id",
            "vector",
            "radius",
            F.col("cell").alias("home"),
            F.explode("to_visit").alias("cell"),
        )
        queries_df = index.refine(nearby_cells_df, reach).filter("cell != home")
        build_handler = partial(_build_cross_cell_handler, count=count, reach=reach)
        results_df = results_df.unionByName(
            index.meet(
                queries_df,
                local_df.select("cell", "id", "vector"),
                build_handler,
                _FOUND,
            )
        )

    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    candidates_df = results_df.select(
        "id", F.inline(F.arrays_zip("neighbour_id", "distance"))
    )
    return candidates_df.withColumn("neighbour_rank", rank).filter(
        F.col("neighbour_rank") <= count
    )


def _search_local_cell(
    batches: Iterator[pa.RecordBatch], tree: KdTree, count: int, reach: float
) -> Iterator[pa.RecordBatch]:
    """Yield each row's neighbours within its cell, and the top-level cells that may contain closer ones."""
    cell_table = pa.Table.from_batches(batches)
    cell_id, (ids, points) = cell_table["cell"][0], _sort_by_id(
        cell_table["id"], cell_table["vector"]
    )
    del cell_table
    block_index = BlockIndex.of(points)
    # Order rows by block so that queries in a batch are close together and scan few blocks.
    rows_by_block = np.concatenate(list(block_index.members.values()))
    for rows in np.split(
        rows_by_block, range(_ANSWERED_ROWS, len(ids), _ANSWERED_ROWS)
    ):
        queries = points[rows]
        radii = np.full(len(rows), np.inf)
        query_idx, point_idx, distances = find_nearest_points(
            queries, radii, points, count + 1, reach, block_index
        )
        query_idx, point_idx, distances = [
            column[rows[query_idx] != point_idx]
            for column in (query_idx, point_idx, distances)
        ]
        lengths = np.bincount(query_idx, minlength=len(rows))
        radii[lengths >= count] = distances[np.cumsum(lengths)[lengths >= count] - 1]

        probe_query_idx, probe_cells = tree.visits(queries, reach * radii)
        yield pa.record_batch(
            {
                "id": ids[rows],
                "neighbour_id": to_list_array(ids[point_idx], lengths),
                "distance": to_list_array(distances, lengths),
                "vector": to_list_array(queries, np.full(len(rows), points.shape[1])),
                "cell": pa.repeat(cell_id, len(rows)),
                "radius": radii,
                "to_visit": to_list_array(
                    probe_cells[np.argsort(probe_query_idx)],
                    np.bincount(probe_query_idx, minlength=len(rows)),
                ),
            }
        )


def _build_cross_cell_handler(
    residents: pa.Table, count: int, reach: float
) -> QueryHandler:
    """Build a handler that finds this cell's nearest points within each query's search radius."""
    ids, points = _sort_by_id(residents["host_id"], residents["host_vector"])
    block_index = BlockIndex.of(points)

    def handle_queries(query_table: pa.Table) -> pa.Table:
        queries = to_matrix(query_table["vector"])
        radii = query_table["radius"].to_numpy()
        query_idx, point_idx, distances = find_nearest_points(
            queries, radii, points, count, reach, block_index
        )
        lengths = np.bincount(query_idx, minlength=len(queries))
        result_columns = {
            "neighbour_id": to_list_array(ids[point_idx], lengths),
            "distance": to_list_array(distances, lengths),
        }
        return pa.table({"id": query_table["id"], **result_columns})

    return handle_queries


def _sort_by_id(
    ids: pa.ChunkedArray, vectors: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the matching vector matrix, copying the vectors only once."""
    order = np.argsort(ids.to_numpy(), kind="stable")
    positions = np.argsort(order)
    points = np.empty((len(ids), len(vectors[0])))
    for chunk in filter(len, vectors.chunks):
        points[positions[: len(chunk)]], positions = (
            to_matrix(chunk),
            positions[len(chunk) :],
        )
    return ids.to_numpy()[order], points
