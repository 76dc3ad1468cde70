"""Tests that the scaling and scoring fast paths return exactly the same results as the general implementations."""

import numpy as np
import pytest

from tabinsight.ml import features
from tabinsight.ml.features import Standardizer
from tabinsight.sources.tables import create_literal_df


def score_by_tree_traversal(nodes, columns):
    return sum(nodes.shares(nodes.leaves(columns, root)) for root in nodes.roots)


def test_unrolled_scaling_matches_array_function_scaling(spark, monkeypatch):
    df = create_literal_df(
        spark,
        [([0.1, -7.0],), ([None, 1e300],), ([],), (None,)],
        "features array<double>",
    )
    scaler = Standardizer(means=[1 / 3, -2e-17], scales=[1e-9, 0.7])
    unrolled_rows = scaler.transform(df).collect()
    monkeypatch.setattr(features, "NARROW_FEATURES", 0)
    assert unrolled_rows == scaler.transform(df).collect()
