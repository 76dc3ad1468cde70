"""Support vector machines with linear or RBF kernels, and probability calibration of their margins."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.draws import SEED, random_bits
from tabinsight.functions.matrices import to_list_array, to_matrix
from tabinsight.ml.hinge import HingeLossSolver
from tabinsight.ml.stages import (
    PROBABILITY_THRESHOLD,
    VECTOR_COL,
    ArrayToVector,
    LinearScorer,
    PersistableTransformer,
    param,
    with_score,
)
from tabinsight.ml.training import Learner, TrainingSet, choose_num_partitions
from tabinsight.ml.tuning import out_of_fold_scores
from tabinsight.runtime import checkpoint

NUM_LANDMARKS = 256
MAX_ITERATIONS = 2_000

# The hinge loss converges slowly near the optimum. This tolerance stops about 0.1% above the minimum objective.
_TOLERANCE = 3e-4
# With a single class every margin is 1 or -1, which a sigmoid this steep maps to a probability of effectively 1 or 0.
_SATURATED_SIGMOID_SLOPE = -50.0


@dataclass(frozen=True)
class SupportVectorMachine(Learner):
    """Minimises ``cost * total hinge loss + ||weights||^2 / 2``. The score is the margin.

    The RBF kernel is approximated using ``landmarks`` sampled rows. More landmarks reduce the error and increase
    runtime proportionally, but need no extra storage. Fitting raises if it does not converge within ``max_iterations``.
    """

    cost: float = 1.0
    kernel: str = "linear"
    landmarks: int = field(default=NUM_LANDMARKS, kw_only=True)
    max_iterations: int = field(default=MAX_ITERATIONS, kw_only=True)

    certain_scores = (-1.0, 1.0)

    def __post_init__(self) -> None:
        if self.kernel not in ("linear", "rbf"):
            raise ValueError(
                f"The kernel must be 'linear' or 'rbf', not {self.kernel!r}."
            )

    def objective(self, scorer: LinearScorer, df: DataFrame) -> float:
        """Evaluate the training objective of a linear SVM on ``df``."""
        sign = 2 * F.col("label") - 1
        loss = (
            scorer.transform(df)
            .agg(F.sum(F.greatest(1 - sign * F.col("score"), F.lit(0.0))))
            .first()[0]
        )
        return sum(weight**2 for weight in scorer["weights"]) / 2 + self.cost * (
            loss or 0.0
        )

    def _fit(self, training: TrainingSet) -> PipelineModel:
        # Cache the fit, since calibrating the best model from a search needs the same models on the same folds.
        return training.derived(("machine", self), partial(self._solve, training))

    def _solve(self, training: TrainingSet) -> PipelineModel:
        if self.kernel == "linear":
            weights, intercept = self._solve_linear(training)
            return PipelineModel(
                [
                    LinearScorer(
                        weights=weights.tolist(), intercept=intercept, log_odds=False
                    )
                ]
            )

        kernel = training.derived(
            ("kernel", self.landmarks),
            partial(RbfKernel.learn, training, self.landmarks),
        )
        solver = HingeLossSolver(
            kernel.similarities, kernel.whitening(), self.cost, self.max_iterations
        )
        weights, intercept = solver.solve(training, _TOLERANCE)
        make_scorer = partial(
            RbfScorer,
            gamma=kernel.gamma,
            landmarks=kernel.landmarks.tolist(),
            intercept=intercept,
        )
        return PipelineModel([make_scorer(weights=(solver.basis @ weights).tolist())])

    def _solve_linear(self, training: TrainingSet) -> tuple[np.ndarray, float]:
        if training.is_tall:
            solver = HingeLossSolver(
                np.asarray, np.eye(training.width), self.cost, self.max_iterations
            )
            # The solver stops once its duality gap is within twice the given tolerance.
            return solver.solve(training, _TOLERANCE / 2)
        estimator = LinearSVC(
            featuresCol=VECTOR_COL,
            regParam=1 / (self.cost * training.size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=_TOLERANCE,
        )
        model = training.fit(estimator, ArrayToVector().transform(training.rows))
        if model.summary().totalIterations >= self.max_iterations:
            raise RuntimeError(f"{self} did not converge.")
        return model.coefficients.toArray(), model.intercept


def get_hyperplane(model: PipelineModel, num_features: int) -> LinearScorer:
    """Return the weights and intercept of a fitted linear SVM. All weights are 0 if it was trained on a single class."""
    stage = model.stages[0]
    if isinstance(stage, LinearScorer):
        return stage
    return LinearScorer(
        weights=[0.0] * num_features, intercept=stage["score"], log_odds=False
    )


@dataclass(frozen=True)
class RbfKernel:
    """The kernel ``exp(-gamma * squared distance)`` between rows and a fixed number of landmark rows.

    An exact kernel SVM compares all pairs of rows. The Nystroem method (Williams and Seeger 2001)
    approximates this using each row's similarities to the landmarks, reducing the problem to a linear SVM.
    """

    gamma: float
    landmarks: np.ndarray

    @classmethod
    def learn(cls, training: TrainingSet, count: int = NUM_LANDMARKS) -> RbfKernel:
        """Sample random landmarks and set ``gamma = 1 / (feature count * variance of all values)``."""
        sample = (
            training.rows.orderBy(random_bits("landmarks", SEED, *training.key))
            .select("features")
            .take(count)
        )
        variance = (
            training.rows.select(F.explode("features").alias("value"))
            .agg(F.var_pop("value"))
            .first()[0]
        )
        landmarks = np.array([row.features for row in sample])
        return cls(1 / (landmarks.shape[1] * variance) if variance else 1.0, landmarks)

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the input rows and the landmarks."""
        sq_distances = (features**2).sum(axis=1)[:, None] + (self.landmarks**2).sum(
            axis=1
        )
        sq_distances -= 2 * features @ self.landmarks.T
        np.maximum(sq_distances, 0, out=sq_distances)
        sq_distances *= -self.gamma
        return np.exp(sq_distances, out=sq_distances)

    def whitening(self) -> np.ndarray:
        """Compute the inverse square root of the landmark kernel matrix."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.landmarks))
        is_significant = eigenvalues > 1e-8 * eigenvalues[-1]
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ) @ eigenvectors[:, is_significant].T

    def map_features(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with arrays whose dot products approximate the kernel."""
        whitening = self.whitening()

        @F.arrow_udf("array<double>")
        def apply_feature_map(features: pa.Array) -> pa.Array:
            vectors = self.similarities(to_matrix(features)) @ whitening
            return to_list_array(vectors, np.full(len(vectors), vectors.shape[1]))

        return df.withColumn("features", apply_feature_map("features"))


class RbfScorer(PersistableTransformer):
    """Scores rows by a weighted sum of their similarities to the landmarks."""

    gamma = param("gamma", "the inverse width of the kernel")
    landmarks = param("landmarks", "the features of the landmark rows")
    weights = param("weights", "the weight of each landmark")
    intercept = param("intercept", "the constant term")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kernel = RbfKernel(self["gamma"], np.array(self["landmarks"]))
        weights = np.array(self["weights"])

        @F.arrow_udf("double")
        def sum_weighted_similarities(features: pa.Array) -> pa.Array:
            return pa.array(
                (kernel.similarities(to_matrix(features)) * weights).sum(axis=1)
            )

        return with_score(
            dataset, sum_weighted_similarities("features") + self["intercept"], 0.0
        )


class PlattScaler(PersistableTransformer):
    """Renames the raw score to ``margin``, then scores and predicts using ``1 / (1 + exp(a * margin + b))``."""

    a = param("a", "the factor on the margin")
    b = param("b", "the offset")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = 1 / (1 + F.exp(self["a"] * F.col("margin") + self["b"]))
        return with_score(
            dataset.withColumnRenamed("score", "margin"),
            probability,
            PROBABILITY_THRESHOLD,
        )


@dataclass(frozen=True)
class Calibration:
    """A probability-calibrated SVM and the out-of-fold scores for its training rows."""

    model: PipelineModel
    out_of_fold: DataFrame


def calibrate(
    svm: SupportVectorMachine, training: TrainingSet, num_folds: int
) -> Calibration:
    """Fit the SVM and calibrate it by fitting a sigmoid to its out-of-fold margins (Platt 1999).

    In-sample margins are overconfident and would bias the calibration.
    """
    fit_tasks = [
        partial(svm.fit, training),
        partial(out_of_fold_scores, svm, training, num_folds),
    ]
    model, margins_df = training.run_fits(fit_tasks)
    margins_df = checkpoint(
        margins_df.repartition(choose_num_partitions(training.size), *training.key)
    )
    scaler = PlattScaler(a=_SATURATED_SIGMOID_SLOPE, b=0.0)
    if len(training.labels) == 2:
        logistic_model = LogisticRegression().fit(
            margins_df.select(
                "label", array_to_vector(F.array("score")).alias("features")
            )
        )
        scaler = PlattScaler(
            a=-float(logistic_model.coefficients[0]), b=-logistic_model.intercept
        )
    return Calibration(
        PipelineModel([*model.stages, scaler]), scaler.transform(margins_df)
    )
