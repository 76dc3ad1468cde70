"""Tests that the RBF-kernel SVM converges without materialising each row's similarities to the landmarks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabinsight.ml import hinge
from tabinsight.ml.svm import RbfKernel, SupportVectorMachine
from tabinsight.ml.training import TrainingSet
from tabinsight.sources.tables import create_literal_df
from tests.support import brute_force
from tests.support.compare import as_pandas


@pytest.fixture
def ring(spark):
    """Return labelled points in three folds, where points far from the origin are mostly positive."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 3))
    labels = (points**2).sum(axis=1) + rng.normal(size=600) > 4
    rows = [
        (i, int(labels[i]), point, i % 3) for i, point in enumerate(points.tolist())
    ]
    return create_literal_df(
        spark, rows, "id bigint, label int, features array<double>, fold int"
    )


@pytest.fixture
def stored_widths(ring, monkeypatch):
    """Record the maximum feature array length of every checkpointed DataFrame."""
    widths = set()
    original_checkpoint = type(ring).checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        widths.add(checkpointed_df.agg(F.max(F.size("features"))).first()[0])
        return checkpointed_df

    monkeypatch.setattr(type(ring), "checkpoint", checkpoint_spy)
    return widths


def test_fit_does_not_checkpoint_expanded_features(ring, stored_widths):
    scored = as_pandas(
        SupportVectorMachine(kernel="rbf")
        .fit(TrainingSet.of(ring, ["id"]))
        .transform(ring)
    )
    assert (
        stored_widths == {3} and brute_force.roc_auc(scored.label, scored.score) > 0.9
    )


@pytest.mark.parametrize("few_rows", [100, 1_000], ids=["thinned start", "cold start"])
def test_solver_minimises_full_objective_from_warm_or_cold_start(
    ring, monkeypatch, few_rows
):
    monkeypatch.setattr(hinge, "MIN_PARTITION_ROWS", few_rows)
    training_set = TrainingSet.of(ring, ["id"])
    kernel = RbfKernel.learn(training_set, 20)
    weights, intercept = hinge.HingeLossSolver(
        kernel.similarities, kernel.whitening(), 1.0, 100
    ).solve(training_set, 3e-4)
    mapped = as_pandas(kernel.map_features(ring))
    inputs = np.vstack(mapped.features), mapped.label.to_numpy()
    objective = brute_force.hinge_objective(*inputs, np.append(intercept, weights))
    assert objective <= 1.001 * brute_force.min_hinge_objective(*inputs)


def test_fit_raises_when_not_converged_within_max_iterations(ring):
    with pytest.raises(RuntimeError, match="did not converge"):
        SupportVectorMachine(kernel="rbf", max_iterations=2).fit(
            TrainingSet.of(ring, ["id"])
        )
