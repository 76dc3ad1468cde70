"""Tests for train/test splits, cross-validation folds, nearest-neighbour search and SMOTE oversampling."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabinsight.operators import neighbours, sampling, smote
from tabinsight.operators.kdtree import find_nearest_points
from tabinsight.plans.purchase import queries
from tabinsight.sources.tables import create_literal_df
from tests.support import brute_force
from tests.support.compare import as_pandas, get_physical_plan, collect_sorted_rows


def make_labelled_points(spark, points, labels):
    rows = zip(range(len(points)), labels, np.asarray(points, float).tolist())
    return create_literal_df(
        spark, rows, "id bigint, label int, features array<double>"
    )


def neighbour_recall(actual, ids, points):
    """Assert that each point's neighbours are distinct, exclude itself and have correct distances; return recall."""
    k = min(5, len(points) - 1)
    query_idx, neighbour_idx = (
        np.searchsorted(ids, actual.iloc[:, i]).reshape(-1, k) for i in (0, 2)
    )
    distances = actual.distance.to_numpy().reshape(-1, k)
    assert (
        list(query_idx[:, 0]) == list(range(len(points)))
        and (query_idx != neighbour_idx).all()
    )
    assert list(actual.neighbour_rank) == list(range(1, k + 1)) * len(points)
    assert (
        all(len(set(row)) == k for row in neighbour_idx)
        and (np.diff(distances) >= 0).all()
    )
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(points[query_idx] - points[neighbour_idx], axis=2),
        atol=1e-9,
    )
    return (distances <= brute_force.neighbour_distances(points, k) + 1e-9).mean()


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=6), st.fractions(0, 1))
def test_apportion_sums_to_total_and_is_proportional_within_one_row(sizes, fraction):
    total = math.ceil(sum(sizes) * fraction)
    allocations = sampling.apportion(total, dict(enumerate(sizes)))
    assert sum(allocations.values()) == total
    assert all(
        abs(allocations[i] - Fraction(total * size, sum(sizes))) < 1
        for i, size in enumerate(sizes)
    )


def test_split_is_exact_uniform_and_independent_of_partitioning(spark, monkeypatch):
    df = spark.range(20_003).selectExpr(
        "id div 10 AS part", "string(id % 10) AS line", "id % 7 = 0 AS label"
    )
    split_df = sampling.train_test_split(
        df, ["part", "line"], Fraction(1, 5), stratify="label"
    )
    assert "Exchange" not in get_physical_plan(split_df)
    test_rows = as_pandas(split_df).query("split == 'test'")
    assert (
        len(test_rows) == 4_001
        and abs(test_rows.label.sum() - 4_001 * 2_858 / 20_003) < 1
    )
    assert np.ptp(np.histogram(test_rows.part, 4)[0]) < 150

    monkeypatch.setattr(sampling, "BUCKET_ROWS", 2)
    repartitioned_df = sampling.train_test_split(
        df.repartition(3), ["part", "line"], Fraction(1, 5), stratify="label"
    )
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(split_df)


@pytest.mark.parametrize("rows", [2, 11])
def test_contiguous_folds_assign_remainder_to_first_folds(spark, rows):
    folds = as_pandas(
        sampling.contiguous_folds(spark.range(rows), ["id"], 3), "id"
    ).fold
    assert list(folds) == [
        fold
        for fold, indices in enumerate(np.array_split(range(rows), 3))
        for _ in indices
    ]


def test_random_folds_are_stratified_shuffled_and_deterministic(spark):
    df = spark.range(305).selectExpr("id", "id < 100 AS label")
    folds_df = sampling.random_folds(df, ["id"], 3, stratify="label")
    actual = as_pandas(folds_df, "id")
    assert (
        list(actual.groupby(["label", "fold"]).size()) == [69, 68, 68, 34, 33, 33]
        and actual.fold[:20].nunique() == 3
    )
    assert collect_sorted_rows(
        sampling.random_folds(df.repartition(5), ["id"], 3, stratify="label")
    ) == collect_sorted_rows(folds_df)


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.integers(0, 1_000),
    st.integers(1, 900),
    st.integers(1, 6),
    st.sampled_from([0.0, 1e9]),
)
def test_local_kdtree_search_matches_brute_force(seed, num_points, num_dims, offset):
    rng = np.random.default_rng(seed)
    points = rng.lognormal(size=(num_points, num_dims)).round(1) + offset * (
        rng.random((num_points, 1)) < 0.1
    )
    query_points = points[:50] + 0.05
    _, _, distances = find_nearest_points(
        query_points, np.full(len(query_points), np.inf), points, 5, neighbours.EXACT
    )
    expected = np.sort(np.linalg.norm(query_points[:, None] - points, axis=2))[:, :5]
    np.testing.assert_allclose(distances, expected.ravel())


@pytest.mark.parametrize(
    ("reach", "least_share"), [(neighbours.EXACT, 1.0), (neighbours.APPROXIMATE, 0.9)]
)
def test_neighbour_recall_across_cells_with_many_duplicate_points(
    spark, monkeypatch, reach, least_share
):
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 200)
    monkeypatch.setattr(neighbours, "LOT_ROWS", 60)
    rng = np.random.default_rng(6)
    random_points = rng.lognormal(size=(2_000, 4)).round(1)
    points = rng.permutation(
        np.vstack(
            [
                random_points,
                np.ones((1_000, 4)),
                np.zeros((6, 4)),
                np.full((3, 4), 500.0),
            ]
        )
    )
    df = make_labelled_points(spark, points, [1] * len(points))
    actual = as_pandas(
        neighbours.nearest_neighbours(df, "id", "features", 5, reach),
        "id",
        "neighbour_rank",
    )
    assert neighbour_recall(actual, np.arange(len(points)), points) >= least_share


def test_approximate_neighbours_maintain_recall_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", 50)
    points = np.random.default_rng(9).normal(size=(3_000, 5))
    df = make_labelled_points(spark, points, [1] * len(points))
    actual_df = neighbours.nearest_neighbours(
        df, "id", "features", 5, neighbours.APPROXIMATE
    )
    assert (
        neighbour_recall(
            as_pandas(actual_df, "id", "neighbour_rank"), np.arange(3_000), points
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("query", "least_share"),
    [("smote_neighbours", 1.0), ("smote_neighbours_approx", 0.9)],
)
def test_session_neighbour_recall(spark, medium_dir, query, least_share):
    features, labels = brute_force.session_features(medium_dir)
    minority = features[labels == 1]
    actual = as_pandas(
        getattr(queries, query)(spark, medium_dir), "session_id", "neighbour_rank"
    )
    assert neighbour_recall(actual, minority.index, minority.to_numpy()) >= least_share


def test_smote_interpolates_sessions_between_nearest_neighbours(spark, medium_dir):
    features, labels = brute_force.session_features(medium_dir)
    actual = as_pandas(
        queries.smote_oversample(spark, medium_dir), "session_id", "copy_no"
    )
    original = actual[actual.copy_no == 0]
    synthetic = actual[actual.copy_no > 0]
    np.testing.assert_allclose(np.vstack(original.features), features)
    assert list(original.label) == list(labels) and actual.label.mean() == 0.5
    assert list(synthetic.copy_no) == list(
        synthetic.groupby("session_id").cumcount() + 1
    )

    minority = features[labels == 1]
    x = minority.loc[synthetic.session_id].to_numpy()
    y = minority.loc[synthetic.neighbour_id].to_numpy()
    np.testing.assert_allclose(
        np.vstack(synthetic.features),
        x + synthetic.gap.to_numpy()[:, None] * (y - x),
        atol=1e-9,
    )
    exact_distances = brute_force.neighbour_distances(minority.to_numpy(), 5)[
        minority.index.get_indexer(synthetic.session_id)
    ]
    ranks = (np.linalg.norm(x - y, axis=1)[:, None] > exact_distances + 1e-9).sum(
        axis=1
    )
    np.testing.assert_allclose(np.bincount(ranks)[:5] / len(synthetic), 0.2, atol=0.03)
    np.testing.assert_allclose(
        np.histogram(synthetic.gap, 4, (0, 1))[0] / len(synthetic), 0.25, atol=0.02
    )


@pytest.mark.parametrize(
    ("zeros", "ones", "grown"), [(2, 95, 95), (1, 4, 1), (3, 3, 3)]
)
def test_oversample_handles_tiny_classes(spark, monkeypatch, zeros, ones, grown):
    monkeypatch.setattr(smote, "LOT_COPIES", 10)
    df = make_labelled_points(
        spark, np.arange(zeros + ones)[:, None], [0] * zeros + [1] * ones
    )
    actual = as_pandas(smote.oversample(df, "id"))
    assert list(actual.groupby("label").size()) == [grown, ones]
    assert not actual.duplicated(["id", "copy_no"]).any()
