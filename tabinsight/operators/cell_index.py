"""A hierarchical index that partitions vectors into cells of bounded size, adding levels as needed.

The top-level tree is built from a fixed-size sample collected to the driver. Executors then build a subtree for each
oversized cell from a sample of the same size. Subtrees are stored in a DataFrame and co-partitioned with the rows
in a shuffle, so no process ever holds more than one sample and one tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabinsight.functions.draws import SEED, random_uniform
from tabinsight.functions.matrices import to_matrix
from tabinsight.operators.kdtree import KdTree
from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint

# A tree splits a cell into at most roughly BRANCHES child cells and is built from at most 256 * 32 = 8,192 rows.
BRANCHES, SAMPLE_PER_BRANCH = 256, 32
# A cell is split again if it has more than this multiple of the target row count.
CROWDING = 3
# Maximum number of Arrow batches of query rows held in memory at once.
SERVED_BATCHES = 3

_CUTS = "cell bigint, node bigint, axis bigint, low double, at double, high double, child bigint"
QueryHandler = Callable[[pa.Table], pa.Table]
_QueryHandlerFactory = Callable[[pa.Table], QueryHandler]


@dataclass(frozen=True)
class CellIndex:
    """The ``top`` k-d tree, plus one DataFrame per lower level with the splits of the cells subdivided there.

    Rows have a unique ``id`` and a ``vector``. Work on cells is distributed across ``tasks`` tasks, each of which
    processes at most roughly ``lot_rows`` of a cell's query rows at a time.
    """

    top: KdTree
    levels: tuple[DataFrame, ...]
    tasks: int
    lot_rows: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        size: int,
        num_cells: int,
        rows_per_cell: int,
        rows_per_bucket: int,
    ) -> tuple[CellIndex, DataFrame]:
        """Index ``size`` materialized rows into about ``num_cells`` cells; return the index and the rows with ``cell``."""
        top_tree = _build_top_tree(points, size, min(num_cells, BRANCHES))

        @F.arrow_udf("bigint")
        def assign_top_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(top_tree.home_cells(to_matrix(vectors)), pa.int64())

        index = cls(top_tree, (), num_cells, rows_per_bucket)
        assigned_df = points.withColumn("cell", assign_top_cell("vector"))
        while size > CROWDING * rows_per_cell:
            assigned_df = checkpoint(assigned_df)
            splits_df = checkpoint(_build_tree_level(assigned_df, rows_per_cell))
            if splits_df.isEmpty():
                break
            index = replace(index, levels=(*index.levels, splits_df))
            assigned_df = index._descend(
                assigned_df.withColumn("radius", F.lit(0.0)), splits_df, reach=0
            ).drop("radius")
        return index, assigned_df

    def refine(self, queries_df: DataFrame, reach: float) -> DataFrame:
        """Route queries from top-level cells to the leaf cells within ``reach`` times ``radius``."""
        for splits_df in self.levels:
            queries_df = checkpoint(self._descend(queries_df, splits_df, reach))
        return queries_df

    def meet(
        self,
        queries_df: DataFrame,
        reference_df: DataFrame,
        receive: _QueryHandlerFactory,
        schema: StructType | str,
    ) -> DataFrame:
        """Stream each salted bucket of a cell's queries through a handler built from the cell's reference rows.

        ``receive`` builds the handler. Reference columns are prefixed with ``host_``.
        """
        bucket_counts = LookupTable(
            queries_df.groupBy("cell").agg(
                F.ceil(F.count("*") / self.lot_rows).alias("lots")
            ),
            ["cell"],
        )
        salted_df = bucket_counts.attach(queries_df).withColumn(
            "lot", F.pmod(F.xxhash64("id"), "lots")
        )
        replicated_df = bucket_counts.attach(reference_df).withColumn(
            "lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
        )
        replicated_df = replicated_df.toDF(
            *[f"host_{name}" for name in replicated_df.columns]
        )
        combined_df = replicated_df.withColumnsRenamed(
            {"host_cell": "cell", "host_lot": "lot"}
        ).withColumn("visiting", F.lit(0))
        combined_df = combined_df.unionByName(
            salted_df.withColumn("visiting", F.lit(1)), allowMissingColumns=True
        )
        sorted_df = combined_df.repartition(
            self.tasks, "cell", "lot"
        ).sortWithinPartitions("cell", "lot", "visiting")
        return sorted_df.mapInArrow(partial(_process_query_groups, receive), schema)

    def _descend(
        self, rows: DataFrame, splits_df: DataFrame, reach: float
    ) -> DataFrame:
        """Route each row of a split cell to its own child cell and all others within ``reach`` times ``radius``."""

        def build_router(splits: pa.Table) -> QueryHandler:
            fields = [splits[f"host_{name}"].to_pylist() for name in KdTree.CUT_FIELDS]
            return partial(route, KdTree.from_cuts(zip(*fields)))

        def route(tree: KdTree, queries: pa.Table) -> pa.Table:
            row_indices, node_ids = tree.visits(
                to_matrix(queries["vector"]), reach * queries["radius"].to_numpy()
            )
            return (
                queries.select(columns)
                .take(row_indices)
                .append_column("node", pa.array(node_ids))
            )

        columns = rows.columns
        schema = rows.withColumn("node", F.col("cell")).schema
        split_cells = LookupTable(splits_df.select("cell").distinct(), ["cell"])
        routed_df = self.meet(
            split_cells.attach(rows, "semi"), splits_df, build_router, schema
        )
        reassigned_df = routed_df.withColumn("cell", F.xxhash64("cell", "node")).drop(
            "node"
        )
        return split_cells.attach(rows, "anti").unionByName(reassigned_df)


def _process_query_groups(
    receive: _QueryHandlerFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield results for all queries. Input must be sorted by cell and bucket, with reference rows first."""
    for (_, _, is_query), group in groupby(
        _split_batches_by_key(batches), itemgetter(0)
    ):
        group_batches = map(itemgetter(1), group)
        if not is_query:
            # Release the previous bucket's reference rows before loading this bucket's.
            handler = None
            handler = receive(pa.Table.from_batches(group_batches))
        while chunk := list(islice(group_batches, SERVED_BATCHES)):
            yield from handler(pa.Table.from_batches(chunk)).to_batches()


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy() for name in ("cell", "lot", "visiting")]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield keys[start].tolist(), batch.slice(start, end - start)


def _build_tree(sample: pa.Table) -> KdTree:
    # Leaves end up between half the size limit and the full limit, so set the limit above the target mean size.
    return KdTree(to_matrix(sample.sort_by("id")["vector"]), SAMPLE_PER_BRANCH * 3 // 2)


def _build_top_tree(points: DataFrame, size: int, num_branches: int) -> KdTree:
    if num_branches == 1:
        return KdTree.from_cuts([])
    sample_size = num_branches * SAMPLE_PER_BRANCH
    random_value = random_uniform("cells", SEED, "id")
    return _build_tree(
        points.filter(random_value < 2 * sample_size / size)
        .orderBy(random_value)
        .limit(sample_size)
        .toArrow()
    )


def _build_tree_level(assigned_df: DataFrame, rows_per_cell: int) -> DataFrame:
    """Build a subtree for each oversized cell and return the splits."""

    def compute_splits(sample: pa.Table) -> pa.Table:
        field_types = [pa.int64()] * 3 + [pa.float64()] * 3 + [pa.int64()]
        splits = [
            (sample["cell"][0].as_py(), *split) for split in _build_tree(sample).cuts()
        ]
        return pa.Table.from_struct_array(
            pa.array(splits, pa.struct(zip(["cell", *KdTree.CUT_FIELDS], field_types)))
        )

    row_count = F.col("count")
    sample_fraction = (
        F.least(F.ceil(row_count / rows_per_cell), F.lit(BRANCHES))
        * SAMPLE_PER_BRANCH
        / row_count
    )
    oversized_df = (
        assigned_df.groupBy("cell")
        .count()
        .filter(row_count > CROWDING * rows_per_cell)
        .select("cell", sample_fraction.alias("share"))
    )
    samples_df = (
        LookupTable(oversized_df, ["cell"])
        .attach(assigned_df)
        .filter(random_uniform("cells", SEED, "id", "cell") < F.col("share"))
    )
    return samples_df.groupBy("cell").applyInArrow(compute_splits, _CUTS)
