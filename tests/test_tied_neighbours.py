"""Tests for ties in nearest-neighbour search.

Indicator features produce many equidistant points, which distance bounds cannot prune.
"""

import tracemalloc

import numpy as np

from tabinsight.operators.kdtree import find_nearest_points
from tabinsight.operators.neighbours import EXACT


def test_ties_are_broken_by_lowest_index_with_bounded_memory():
    points = np.vstack([np.eye(60), -np.eye(60)])
    query_points = np.zeros((20_000, 60))
    tracemalloc.start()
    try:
        _, neighbour_idx, distances = find_nearest_points(
            query_points, np.full(len(query_points), np.inf), points, 5, EXACT
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (neighbour_idx.reshape(len(query_points), 5) == np.arange(5)).all() and (
        distances == 1
    ).all()
    assert peak_bytes < 50e6
