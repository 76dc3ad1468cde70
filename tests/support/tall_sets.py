"""Builder for a training set that is too large for a single partition."""

import numpy as np

from tabinsight.functions.matrices import to_matrix
from tabinsight.ml.training import MIN_PARTITION_ROWS, TrainingSet


def tall_training_set(spark):
    """Return a training set with two collinear indicators and noisy labels, plus its feature and label arrays."""
    df = spark.range(MIN_PARTITION_ROWS + 2_000).selectExpr(
        "id",
        "int(2 * sin(id) + int(id % 3 = 0) + hash(id) / 1e9 > 1) AS label",
        "array(sin(id), cos(3 * id), int(id % 3 = 0), int(id % 3 != 0)) AS features",
    )
    table = df.toArrow()
    return (
        TrainingSet.of(df, ["id"]),
        to_matrix(table["features"]),
        np.asarray(table["label"]),
    )
