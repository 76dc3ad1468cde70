"""Invariant checks for grid search and end-to-end purchase job results, valid for any parameter grid."""

import math

import numpy as np

from tests.support.compare import as_pandas


def check_search_results(search_df, param_grid):
    """Check grid search results against the expected parameter combinations, in order, and return the best row."""
    actual = as_pandas(search_df, "grid_no")
    assert (
        list(
            actual.iloc[:, 1 : 1 + len(param_grid[0])].itertuples(
                index=False, name=None
            )
        )
        == param_grid
    )
    np.testing.assert_allclose(
        actual.mean_accuracy, actual.filter(regex=r"^accuracy_\d").mean(axis=1)
    )
    assert list(actual.index[actual.best]) == [actual.mean_accuracy.idxmax()]
    assert (
        list(actual.test_accuracy.notna())
        == list(actual.test_roc_auc.notna())
        == list(actual.best)
    )
    return actual[actual.best].iloc[0]


def check_model_comparison(result_df, n_majority):
    """Check that the five models share a balanced test set and their metrics match the confusion matrix counts."""
    actual = as_pandas(result_df, "model").set_index("model")
    assert list(actual.index) == [
        "Boosted Trees",
        "Decision Tree",
        "Logistic Regression",
        "Random Forest",
        "SVM",
    ]
    assert (
        set(actual.test_rows)
        == set(actual.tn + actual.fp + actual.fn + actual.tp)
        == {math.ceil(2 * n_majority / 5)}
    )
    assert set(actual.train_rows + actual.test_rows) == {2 * n_majority}
    assert (actual.tp + actual.fn - actual.tn - actual.fp).abs().max() <= 1
    np.testing.assert_allclose(
        actual.accuracy, (actual.tp + actual.tn) / actual.test_rows
    )
    np.testing.assert_allclose(
        actual.f1, 2 / (1 / actual.precision + 1 / actual.recall)
    )
    return actual
