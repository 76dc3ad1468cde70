"""Tests for the purchase and efficiency models, against the optimum where it is unique and on held-out rows otherwise."""

import glob
import math
import os

import numpy as np
import pandas as pd
import pytest
from tabinsight.ml.svm import RbfKernel, SupportVectorMachine
from tabinsight.ml.training import TrainingSet
from tabinsight.plans.efficiency.jobs import assess_design
from tabinsight.plans.efficiency.labels import TIME_SHARE_COLUMNS, label_sessions
from tabinsight.plans.purchase import models, queries
from tabinsight.plans.purchase.dataset import PurchaseData
from tabinsight.sources.tables import create_literal_df, read_table
from tests.support import brute_force
from tests.support.compare import as_pandas


@pytest.fixture(scope="module")
def held_out(spark, medium_dir):
    """Return the unscaled features, the labels and a boolean mask of test-set sessions."""
    features, labels = brute_force.session_features(medium_dir)
    split = as_pandas(queries.session_stratified_split(spark, medium_dir), "session_id")
    assert list(split.session_id) == list(features.index) and list(split.label) == list(
        labels
    )
    return features, labels, (split.split == "test").to_numpy()


def training_set(spark, points, labels, **kwargs):
    rows = zip(
        range(len(points)),
        np.asarray(labels, int).tolist(),
        np.asarray(points, float).tolist(),
    )
    return TrainingSet.of(
        create_literal_df(spark, rows, "id bigint, label int, features array<double>"),
        ["id"],
        **kwargs,
    )


def test_train_and_test_densities(spark, medium_dir, held_out):
    features, _, is_test = held_out
    assert is_test.sum() == math.ceil(len(is_test) / 5)
    scaled = brute_force.standardised(features, features[~is_test])
    curves = as_pandas(queries.train_test_density(spark, medium_dir), "point").groupby(
        ["feature", "split"]
    )
    assert list(curves.size()) == [200] * 8
    for (feature, split), curve in curves:
        values = scaled[feature][is_test == (split == "test")]
        bandwidth, expected = brute_force.density(values, curve.x)
        assert (curve.n.iloc[0], curve.x.iloc[0]) == (
            len(values),
            pytest.approx(values.min() - 3 * bandwidth),
        )
        np.testing.assert_allclose(curve.density, expected, atol=expected.max() / 1_000)


def test_logistic_probabilities_match_reference_optimum(spark, medium_dir, held_out):
    features, labels, _ = held_out
    scaled = brute_force.standardised(features, features)
    actual = as_pandas(queries.purchase_logistic(spark, medium_dir), "session_id")
    np.testing.assert_allclose(
        actual.probability,
        brute_force.logistic_model(scaled, labels)(scaled),
        rtol=0.005,
    )
    assert list(actual.prediction) == list(actual.probability > 0.5)


def test_linear_svm_objective_is_within_half_percent_of_minimum(
    spark, medium_dir, held_out
):
    features, labels, _ = held_out
    inputs = brute_force.standardised(features, features).to_numpy(), labels.to_numpy()
    actual = as_pandas(queries.purchase_svm_linear(spark, medium_dir), "ordinal")
    assert list(actual.feature) == ["intercept", *features]
    np.testing.assert_allclose(
        actual.objective, brute_force.hinge_objective(*inputs, actual.weight.to_numpy())
    )
    assert actual.objective[0] <= 1.005 * brute_force.min_hinge_objective(*inputs)


def test_rbf_svm_beats_page_value_baseline_on_held_out_sessions(
    spark, medium_dir, held_out
):
    features, labels, is_test = held_out
    actual = as_pandas(queries.purchase_svm_rbf(spark, medium_dir), "session_id")
    assert list(actual.split == "test") == list(is_test) and list(
        actual.prediction
    ) == list(actual.margin > 0)
    baseline_auc = brute_force.roc_auc(labels[is_test], features.page_values[is_test])
    assert brute_force.roc_auc(labels[is_test], actual.margin[is_test]) > baseline_auc


def test_feature_map_approximates_rbf_kernel(spark, small_dir):
    training = (
        PurchaseData.encode(read_table(spark, small_dir, "shop_sessions"))
        .scaled()
        .training_set()
    )
    mapped_df = RbfKernel.learn(training).map_features(training.rows)
    points, vectors = (
        np.vstack(as_pandas(df, "session_id").features)
        for df in (training.rows, mapped_df)
    )
    squared_distances = np.array(
        [((points - point) ** 2).sum(axis=1) for point in points]
    )
    assert (
        np.abs(
            vectors @ vectors.T
            - np.exp(-squared_distances / (points.shape[1] * points.var()))
        ).mean()
        < 0.01
    )


def test_calibration_matches_optimal_sigmoid_on_out_of_fold_margins(
    spark, medium_dir, held_out
):
    actual = as_pandas(
        queries.purchase_svm_calibration(spark, medium_dir), "session_id"
    )
    test = actual[held_out[2]]
    train = actual[~held_out[2]]
    assert (
        test.fold.isna().all()
        and train.fold.nunique() == 5
        and np.ptp(train.fold.value_counts()) <= 1
    )
    reference_model = brute_force.logistic_model(
        train[["margin"]], train.label, penalty=0
    )
    np.testing.assert_allclose(
        actual.probability, reference_model(actual[["margin"]]), atol=0.002
    )
    assert test.probability.mean() == pytest.approx(test.label.mean(), abs=0.03)


def test_decision_tree_fits_training_data_and_generalises(spark, medium_dir, held_out):
    actual = as_pandas(queries.purchase_decision_tree(spark, medium_dir), "session_id")
    test = actual[held_out[2]]
    train = actual[~held_out[2]]
    assert (train.prediction == train.label).mean() > 0.95
    assert brute_force.roc_auc(test.label, test.probability) > 0.6
    positive_rates = train.groupby("probability").label.mean()
    np.testing.assert_allclose(positive_rates, positive_rates.index)


def test_svm_raises_when_not_converged(spark):
    points = np.random.default_rng(7).normal(size=(200, 3))
    with pytest.raises(RuntimeError, match="did not converge"):
        SupportVectorMachine(max_iterations=2).fit(
            training_set(spark, points, points.sum(axis=1) > 0.5)
        )


def test_design_job_approximates_multinomial_optimum(spark, medium_dir, output):
    sessions_df = read_table(spark, medium_dir, "shop_sessions")
    actual = as_pandas(assess_design(sessions_df, output), "session_id")
    shares = as_pandas(label_sessions(sessions_df), "session_id")[
        list(TIME_SHARE_COLUMNS)
    ]
    is_complete = shares.notna().all(axis=1)
    is_test = actual.split == "test"
    assert is_test.sum() == math.ceil(3 * len(actual) / 10) and actual[
        ~is_complete
    ].iloc[:, 3:].isna().all(axis=None)
    reference_model = brute_force.softmax_model(
        shares[is_complete & ~is_test],
        actual.session_category[is_complete & ~is_test],
        3,
    )
    probabilities = actual[is_complete][["p0", "p1", "p2"]].to_numpy()
    np.testing.assert_allclose(
        probabilities, reference_model(shares[is_complete]), atol=0.005
    )
    assert list(actual.predicted[is_complete]) == list(probabilities.argmax(axis=1))
    assert (
        pd.read_parquet(output.path("confusion_matrix")).n.sum()
        == (is_complete & is_test).sum()
    )
    assert set(pd.read_parquet(output.path("missing_shares")).missing) == {
        (~is_complete & ~is_test).sum()
    }


def test_holdout_comparison_evaluates_on_real_sessions_only(
    spark, medium_dir, held_out
):
    features, labels, is_test = held_out
    actual = as_pandas(queries.purchase_holdout_comparison(spark, medium_dir))
    assert len(actual) == 25 and set(actual.test_rows) == {is_test.sum()}
    auc_by_model = actual[actual.metric == "ROC-AUC"].set_index("model").score
    assert auc_by_model.pop(models.TREE) > 0.6
    assert (
        auc_by_model
        > brute_force.roc_auc(labels[is_test], features.page_values[is_test])
    ).all()
