"""Exact Hamming-distance matching of 64-bit fingerprints using pivot distance tables.

A fingerprint's table holds its distances to fixed reference fingerprints, called pivots. By the triangle inequality,
the largest difference between two tables is a lower bound on the distance between their fingerprints. Pairs are
pruned using that bound, and the remaining candidates are verified against their exact distance.

The table also provides blocking keys, which avoids an all-pairs comparison. Each *probe* pivot differs from the
zero pivot in two bits. The offset between the distance to a probe and the distance to zero depends only on those
two bits, so ``d`` differing bits change at most ``d`` offsets. With the probes partitioned into ``d + 2`` bands,
matching fingerprints agree on all offsets in at least two bands, and those offsets identify a *cell*. Oversized cells
are split again using different bands. Cells still too large for one task are divided into tiles, compared pairwise.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.draws import SEED
from tabinsight.llm.batches import segment_positions
from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint

BITS = 64
RANDOM_PIVOTS = 32
TILE_SIZE = 500

_PROBES = BITS // 2
_PARTITION_ROUNDS = 4
_BLOCK_SIZE = 50_000


def _generate_pivots() -> np.ndarray:
    """Generate the zero, probe and random pivots. Random pivots are best at separating unrelated fingerprints."""
    rng = random.Random(SEED)
    probes = [0b11 << 2 * probe for probe in range(_PROBES)]
    return np.array(
        [0, *probes, *(rng.getrandbits(BITS) for _ in range(RANDOM_PIVOTS))], np.uint64
    )


PIVOTS = _generate_pivots()


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return a Hamming distance matrix with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a ``fingerprint`` column of distinct values. Tasks emit spanning trees, not every edge.
    """
    if not 0 <= max_distance <= _PROBES - 2:
        raise ValueError(f"The distance must be between 0 and {_PROBES - 2} bits.")
    grouped = _assign_tiled_cells(fingerprints, max_distance, tile_size).groupBy("cell")
    cells_df = grouped.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return cells_df.mapInArrow(
        partial(_find_cell_edges, max_distance), "a bigint, b bigint"
    )


def _assign_tiled_cells(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows in which every matching pair shares a cell of at most about two tiles."""
    pending_df = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("cell")
    )
    finished_dfs = []
    for round_index in range(_PARTITION_ROUNDS):
        subcells = _subcells(round_index, max_distance)
        members_df = pending_df.select(
            "fingerprint", F.explode(F.array(*subcells)).alias("cell")
        )
        sizes_df = members_df.groupBy("cell").count().filter("count > 1")
        tile_counts = LookupTable(
            sizes_df.select("cell", F.ceil(F.col("count") / tile_size).alias("tiles")),
            ["cell"],
        )
        members_df = checkpoint(tile_counts.attach(members_df))
        # Splitting replicates each row once per subcell and tiling once per tile, so choose the cheaper option.
        should_split = (F.col("tiles") > len(subcells)) & F.lit(
            round_index + 1 < _PARTITION_ROUNDS
        )
        finished_dfs.append(members_df.filter(~should_split))
        pending_df = members_df.filter(should_split)
        if pending_df.isEmpty():
            break
    tile_id = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    paired_df = reduce(DataFrame.union, finished_dfs).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile_pair = F.xxhash64(
        "cell", F.least(tile_id, "other"), F.greatest(tile_id, "other")
    )
    return paired_df.select(tile_pair.alias("cell"), "fingerprint")


def _subcells(round_index: int, max_distance: int) -> list[Column]:
    """Build a fingerprint's subcell keys within its current cell, one for each pair of probe bands."""
    zero_distance, *probe_distances = [
        f"bit_count(fingerprint ^ ({pivot}L))"
        for pivot in PIVOTS[: 1 + _PROBES].view(np.int64)
    ]
    offsets = [f"{distance} - {zero_distance}" for distance in probe_distances]
    random.Random(SEED + round_index).shuffle(offsets)
    bands = [offsets[band :: max_distance + 2] for band in range(max_distance + 2)]
    band_pairs = enumerate(combinations(bands, 2))
    return [
        F.expr(f"xxhash64(cell, {index}, {', '.join(first + second)})")
        for index, (first, second) in band_pairs
    ]


def _find_cell_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["members"]
        block_starts = np.flatnonzero(
            np.diff(cells.offsets.to_numpy()[:-1] // _BLOCK_SIZE, prepend=-1)
        )
        for start, stop in zip(block_starts, [*block_starts[1:], len(cells)]):
            block = cells[start:stop]
            fingerprints = block.flatten().to_numpy()
            left, right = _find_close_pairs(
                fingerprints, block.value_lengths().to_numpy(), max_distance
            )
            distinct, node_ids = np.unique(fingerprints, return_inverse=True)
            roots = distinct[
                _local_connected_components(
                    len(distinct), node_ids[left], node_ids[right]
                )
            ]
            yield pa.record_batch(
                {"a": distinct[roots != distinct], "b": roots[roots != distinct]}
            )


def _local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component. Node ids start at 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _find_close_pairs(
    fingerprints: np.ndarray, cell_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of matching pairs within contiguous cells. Each pass compares rows ``lag`` positions apart."""
    distances = pivot_distances(fingerprints)
    bits = fingerprints.view(np.uint64)
    position_in_cell = segment_positions(cell_sizes)
    indices = np.arange(len(fingerprints))
    pairs = [np.empty((2, 0), np.int64)]
    for lag in range(1, cell_sizes.max()):
        indices = indices[position_in_cell[indices] >= lag]
        candidates = indices[
            np.abs(distances[indices] - distances[indices - lag]).max(axis=1)
            <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates - lag]) <= max_distance
        ]
        pairs.append(np.stack([verified - lag, verified]))
    return np.concatenate(pairs, axis=1)
