"""Tests for the memory usage of nearest-neighbour search.

Query points from outside a cell all hit the same few blocks, so their distances must not be computed all at once.
"""

import tracemalloc

import numpy as np

from tabinsight.operators import neighbours
from tabinsight.operators.kdtree import find_nearest_points


def measure_dense_search(num_queries, reach):
    """Run a search with all query points beyond one corner of the indexed points.

    Return the peak memory in bytes, and the actual and brute-force distances for a sample of the queries.
    """
    rng = np.random.default_rng(2)
    points = rng.random((500, 3))
    query_points = 1 + rng.random((num_queries, 3))
    tracemalloc.start()
    try:
        query_idx, _, distances = find_nearest_points(
            query_points, np.full(num_queries, np.inf), points, 5, reach
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (query_idx == np.repeat(np.arange(num_queries), 5)).all()
    expected = np.sort(np.linalg.norm(query_points[::97, None] - points, axis=2))[:, :5]
    return peak_bytes, distances.reshape(-1, 5)[::97], expected


def test_memory_per_additional_query_is_close_to_result_size():
    small_peak, large_peak = (
        measure_dense_search(num_queries, neighbours.APPROXIMATE)[0]
        for num_queries in (40_000, 80_000)
    )
    assert (large_peak - small_peak) / 40_000 < 400


def test_dense_approximate_search_maintains_recall_with_bounded_memory():
    peak_bytes, actual, expected = measure_dense_search(70_000, neighbours.APPROXIMATE)
    assert peak_bytes < 50e6 and (actual <= expected[:, -1:]).mean() >= 0.9


def test_dense_exact_search_matches_brute_force_with_bounded_memory():
    peak_bytes, actual, expected = measure_dense_search(70_000, neighbours.EXACT)
    assert peak_bytes < 50e6
    np.testing.assert_array_equal(actual, expected)
