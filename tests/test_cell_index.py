"""Tests for the multi-level neighbour index, with limits lowered so a few thousand rows need several levels."""

import numpy as np
import pytest

from tabinsight.operators import cell_index, neighbours
from tabinsight.operators.cell_index import CellIndex
from tabinsight.runtime import checkpoint
from tests.support.compare import as_pandas, collect_sorted_rows
from tests.test_sampling import make_labelled_points, neighbour_recall

CELL_ROWS = 60


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(cell_index, "BRANCHES", 4)
    monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", CELL_ROWS)
    monkeypatch.setattr(neighbours, "LOT_ROWS", 400)


def test_tenfold_input_adds_levels_without_collecting_more_rows(
    spark, small_trees, monkeypatch
):
    collected_counts = []
    df_class = type(spark.range(1))

    def track_row_counts(action):
        def wrapper(df):
            rows = action(df)
            collected_counts.append(len(rows))
            return rows

        return wrapper

    def build_index(size):
        points = np.random.default_rng(size).lognormal(size=(size, 3))
        vectors_df = checkpoint(
            make_labelled_points(spark, points, [1] * size).selectExpr(
                "id", "features AS vector"
            )
        )
        collected_counts.clear()
        with monkeypatch.context() as patch:
            for name in ("collect", "toArrow"):
                patch.setattr(df_class, name, track_row_counts(getattr(df_class, name)))
            index, assigned_df = CellIndex.build(vectors_df, size, 8, CELL_ROWS, 400)
        cells = as_pandas(assigned_df, "id")
        assert list(cells.id) == list(range(size))
        assert cells.cell.value_counts().max() <= cell_index.CROWDING * CELL_ROWS
        return len(index.levels), [count for count in collected_counts if count > 1]

    (small_depth, small_counts), (large_depth, large_counts) = build_index(
        500
    ), build_index(5_000)
    assert (
        small_counts == large_counts == [4 * cell_index.SAMPLE_PER_BRANCH]
        and large_depth >= small_depth + 2
    )


def test_multi_level_index_preserves_exact_neighbours_and_recall(spark, request):
    rng = np.random.default_rng(4)
    points = rng.permutation(
        np.vstack([rng.lognormal(size=(1_500, 4)), np.ones((700, 4))])
    )
    df = make_labelled_points(spark, points, [1] * len(points))
    single_cell_rows = collect_sorted_rows(
        neighbours.nearest_neighbours(df, "id", "features", 5)
    )

    request.getfixturevalue("small_trees")
    assert (
        collect_sorted_rows(neighbours.nearest_neighbours(df, "id", "features", 5))
        == single_cell_rows
    )
    approximate_df = neighbours.nearest_neighbours(
        df, "id", "features", 5, neighbours.APPROXIMATE
    )
    assert (
        neighbour_recall(
            as_pandas(approximate_df, "id", "neighbour_rank"),
            np.arange(len(points)),
            points,
        )
        >= 0.9
    )
