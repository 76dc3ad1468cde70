"""A k-d tree that partitions space into cells for nearest-neighbour search.

The same structure assigns points to Spark tasks and, within a task, to blocks small enough for brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_BLOCK_POINTS = 256
# Maximum queries compared with a block at once. Queries from outside a cell are skewed to its few boundary blocks.
_BLOCK_QUERIES = 512
# Number of queries whose candidates are buffered before top-k selection.
_QUERY_BATCH_SIZE = 32_768
# Distance bounds cannot prune ties, so top-k selection also runs after this many new candidates.
_MAX_BUFFERED_CANDIDATES = 250_000
# Approximate limit on the number of coordinates copied at once.
_MAX_COPIED_VALUES = 500_000
# Relative tolerance, so that rounding errors never cause a point within the bound to be pruned.
_ROUNDING_TOLERANCE = 1e-12


class KdTree:
    """A k-d tree that splits on the highest-variance axis until each cell has at most ``leaf_size`` points.

    The cells (leaves) cover the entire space. Node 0 is the root, and a cell is identified by its node ID.
    """

    # A node spans ``low`` to ``high`` on its split axis. Its children are ``child`` and ``child + 1``.
    CUT_FIELDS = ("node", "axis", "low", "at", "high", "child")

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._cuts = {}
        stack = [(0, np.arange(len(points)), {})]
        while stack:
            node, indices, bounds = stack.pop()
            if len(indices) <= leaf_size:
                continue
            variances = _axis_variances(points, indices)
            if not variances.any():
                continue
            axis = int(variances.argmax())
            values, counts = np.unique(points[indices, axis], return_counts=True)
            mid = np.abs(np.cumsum(counts[:-1]) - len(indices) / 2).argmin()
            threshold = float(
                min(
                    (values[mid] + values[mid + 1]) / 2,
                    np.nextafter(values[mid + 1], -np.inf),
                )
            )
            low, high = bounds.get(axis, (-np.inf, np.inf))
            child = 2 * len(self._cuts) + 1
            self._cuts[node] = (axis, low, threshold, high, child)
            is_left = points[indices, axis] <= threshold
            stack.append((child, indices[is_left], {**bounds, axis: (low, threshold)}))
            stack.append(
                (child + 1, indices[~is_left], {**bounds, axis: (threshold, high)})
            )

    @classmethod
    def from_cuts(cls, splits: Iterable[tuple]) -> KdTree:
        """Rebuild a tree from the rows returned by ``cuts()``."""
        tree = cls(np.empty((0, 0)), 0)
        tree._cuts = {node: tuple(split) for node, *split in splits}
        return tree

    def cuts(self) -> list[tuple]:
        """Serialize the tree's splits as rows of ``CUT_FIELDS``."""
        return [(node, *split) for node, split in self._cuts.items()]

    def cells_near(
        self, points: np.ndarray, radii: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points inside it or closer to it than their search radius."""
        sq_radii = (
            np.zeros(len(points))
            if radii is None
            else radii**2 * (1 + _ROUNDING_TOLERANCE)
        )
        stack = [(0, np.arange(len(points)), np.zeros(len(points)))]
        while stack:
            node, indices, sq_dists = stack.pop()
            if node not in self._cuts:
                yield node, indices
                continue
            axis, low, threshold, high, child = self._cuts[node]
            coords = points[indices, axis]
            far_sq_dists = (
                sq_dists
                - (coords - np.clip(coords, low, high)) ** 2
                + (coords - threshold) ** 2
            )
            for side, inside in enumerate((coords <= threshold, coords > threshold)):
                is_near = inside | (far_sq_dists < sq_radii[indices])
                if is_near.any():
                    stack.append(
                        (
                            child + side,
                            indices[is_near],
                            np.where(inside, sq_dists, far_sq_dists)[is_near],
                        )
                    )

    def visits(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flatten ``cells_near`` into parallel arrays of point indices and cell IDs."""
        cells, indices = zip(*self.cells_near(points, radii))
        return np.concatenate(indices), np.repeat(cells, list(map(len, indices)))

    def home_cells(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        cell_ids = np.empty(len(points), np.int32)
        for cell, indices in self.cells_near(points):
            cell_ids[indices] = cell
        return cell_ids


class BlockIndex(NamedTuple):
    """A k-d tree of blocks small enough for brute-force search, and the point indices in each block."""

    tree: KdTree
    members: dict[int, np.ndarray]

    @classmethod
    def of(cls, points: np.ndarray) -> BlockIndex:
        tree = KdTree(points, _BLOCK_POINTS)
        return cls(tree, dict(tree.cells_near(points)))


def find_nearest_points(
    queries: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    count: int,
    reach: float,
    index: BlockIndex | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(query index, point index, distance)`` for up to ``count`` nearest points within each radius.

    Results are sorted by query, distance and point. Blocks beyond ``reach`` times the radius are pruned. Pass a
    prebuilt ``index`` to reuse it across searches over the same points.
    """
    tree, blocks = index or BlockIndex.of(points)
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_idx, point_idx, dists = _search_blocks(
            queries[batch], radii[batch], points, tree, blocks, count, reach
        )
        results.append((query_idx + start, point_idx, dists))
    return tuple(map(np.concatenate, zip(*results)))


def _search_blocks(
    queries: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    tree: KdTree,
    blocks: dict[int, np.ndarray],
    count: int,
    reach: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sq_radii = radii**2
    for block, batch in _batch_block_queries(tree.cells_near(queries)):
        if len(blocks[block]) >= count:
            sq_dists, error = _squared_distances(queries[batch], points[blocks[block]])
            sq_radii[batch] = np.minimum(
                sq_radii[batch], np.partition(sq_dists, count - 1)[:, count - 1] + error
            )

    candidates, num_buffered = [], 0
    for block, batch in _batch_block_queries(
        tree.cells_near(queries, reach * np.sqrt(sq_radii))
    ):
        sq_dists, error = _squared_distances(queries[batch], points[blocks[block]])
        exceeds_count = (sq_dists <= sq_radii[batch, None]).sum(axis=1) > count
        if exceeds_count.any():
            new_sq_radii = (
                np.partition(sq_dists[exceeds_count], count - 1)[:, count - 1]
                + error[exceeds_count]
            )
            sq_radii[batch[exceeds_count]] = np.minimum(
                sq_radii[batch[exceeds_count]], new_sq_radii
            )
        rows, columns = np.nonzero(sq_dists <= (sq_radii[batch] + error)[:, None])
        query_idx = batch[rows]
        point_idx = blocks[block][columns]
        chunk_size = max(_MAX_COPIED_VALUES // points.shape[1], 1)
        for start in range(0, max(len(query_idx), 1), chunk_size):
            q_idx = query_idx[start : start + chunk_size]
            p_idx = point_idx[start : start + chunk_size]
            candidates.append(
                (q_idx, p_idx, np.linalg.norm(queries[q_idx] - points[p_idx], axis=1))
            )
        if (num_buffered := num_buffered + len(query_idx)) > _MAX_BUFFERED_CANDIDATES:
            candidates = [_select_top_k(candidates, count)]
            num_buffered = 0
    return _select_top_k(candidates, count)


def _select_top_k(
    candidates: list[tuple[np.ndarray, ...]], count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_idx, point_idx, dists = map(np.concatenate, zip(*candidates))
    order = np.lexsort((point_idx, dists, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
        < count
    ]
    return query_idx[order], point_idx[order], dists[order]


def _axis_variances(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute the per-axis variance of the selected points, a few axes at a time."""
    num_dims = points.shape[1]
    chunks = np.array_split(
        points,
        max(min(len(indices) * num_dims // _MAX_COPIED_VALUES, num_dims // 2), 1),
        axis=1,
    )
    return np.concatenate(
        [(chunk[indices] - chunk[indices[0]]).var(axis=0) for chunk in chunks]
    )


def _batch_block_queries(
    block_queries: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    for block, query_idx in block_queries:
        for start in range(0, len(query_idx), _BLOCK_QUERIES):
            yield block, query_idx[start : start + _BLOCK_QUERIES]


def _squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise squared distances with one matrix product, plus a rounding error bound per query."""
    queries = queries - points[0]
    points = points - points[0]
    query_norms = np.einsum("ij,ij->i", queries, queries)
    point_norms = np.einsum("ij,ij->i", points, points)
    sq_dists = queries @ (-2 * points.T)
    sq_dists += point_norms
    sq_dists += query_norms[:, None]
    return sq_dists, _ROUNDING_TOLERANCE * (query_norms + point_norms.max())
