"""Hyperparameters, tuning, evaluation and scoring for the five purchase classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product, starmap

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.categorical import map_labels
from tabinsight.ml.logistic import Logistic
from tabinsight.ml.persistence import ModelBundle
from tabinsight.ml.stages import with_model_scores
from tabinsight.ml.svm import SupportVectorMachine
from tabinsight.ml.training import Learner, TrainingSet
from tabinsight.ml.trees import BoostedTrees, DecisionTree, RandomForest
from tabinsight.ml.tuning import best_trial, grid_search
from tabinsight.operators.alignment import align_summaries
from tabinsight.operators.metrics import BINARY_COUNTS, binary_metrics
from tabinsight.operators.roc import roc_auc
from tabinsight.plans.purchase.dataset import PurchaseData, align_requests
from tabinsight.runtime import checkpoint
from tabinsight.sources.tables import create_literal_df

LOGISTIC = "Logistic Regression"
TREE = "Decision Tree"
FOREST = "Random Forest"
BOOSTING = "Boosted Trees"
SVM = "SVM"

DEFAULT_LEARNERS = {
    LOGISTIC: Logistic(cost=1.0),
    TREE: DecisionTree(),
    FOREST: RandomForest(max_depth=10, trees=100),
    BOOSTING: BoostedTrees(learning_rate=0.1, max_depth=3, rounds=100),
    SVM: SupportVectorMachine(cost=1.0, kernel="linear"),
}

# Grid axes: forest (max depth, min rows to split, trees), boosting (learning rate, max depth, rounds), SVM (cost, kernel).
PARAM_GRIDS = {
    FOREST: list(starmap(RandomForest, product([10, 20], [2, 5], [100, 200]))),
    BOOSTING: list(starmap(BoostedTrees, product([0.01, 0.1], [3, 6], [100, 200]))),
    SVM: list(
        starmap(SupportVectorMachine, product([0.1, 1.0, 10.0], ["linear", "rbf"]))
    ),
}
TUNING_FOLDS = 3

# Display names for metrics and predicted classes in reports.
METRIC_NAMES = {
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1-Score",
    "roc_auc": "ROC-AUC",
}
PREDICTED_OUTCOMES = {0: "Will NOT Purchase", 1: "Will Purchase"}

_SQL_TYPES = {int: "int", float: "double", str: "string"}


def fit_all(
    learners: Mapping[str, Learner], training_set: TrainingSet
) -> dict[str, PipelineModel]:
    """Fit several learners concurrently on the same training set."""
    fit_tasks = [partial(learner.fit, training_set) for learner in learners.values()]
    return dict(zip(learners, training_set.run_fits(fit_tasks)))


def held_out_predictions(
    data: PurchaseData, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Checkpoint and return ``label``, ``model``, ``score`` and ``prediction`` for each test row and model."""
    scored = with_model_scores(data.test.select("label", "features"), models, "scores")
    return checkpoint(scored.select("label", F.inline_outer("scores")))


def compare(predictions: DataFrame) -> DataFrame:
    """Compute ``test_rows``, the confusion matrix counts and the five evaluation metrics for each model."""
    confusion_metrics = binary_metrics(predictions, "label", "prediction", ["model"])
    auc_scores = roc_auc(predictions, "label", "score", ["model"]).select(
        "model", "roc_auc"
    )
    test_rows = sum(map(F.col, BINARY_COUNTS)).alias("test_rows")
    metrics = align_summaries(
        {"counts": confusion_metrics, "areas": auc_scores}, ["model"]
    )
    return metrics.select("model", test_rows, *BINARY_COUNTS, *METRIC_NAMES)


def tune(
    data: PurchaseData,
    model_name: str,
    param_grid: Sequence[Learner],
    model_folder: str,
) -> DataFrame:
    """Run a grid search, refit and save the best model, and return one row per parameter combination.

    Only the best model is evaluated on the test set, so that test data does not leak into model selection.
    """
    spark = data.rows.sparkSession
    training_set = data.training_set(TUNING_FOLDS)
    trials = grid_search(param_grid, training_set, TUNING_FOLDS)
    best = best_trial(trials)
    models = {model_name: best.learner.fit(training_set)}
    ModelBundle(data.encoder, data.scaler, models).save(spark, model_folder)
    test_metrics = (
        compare(held_out_predictions(data, models))
        .select("accuracy", "roc_auc")
        .first()
    )

    rows = [
        (
            grid_no,
            *trial.learner.settings.values(),
            *trial.accuracies,
            trial.mean_accuracy,
            trial is best,
        )
        + (tuple(test_metrics) if test_metrics and trial is best else (None, None))
        for grid_no, trial in enumerate(trials, start=1)
    ]
    schema_fields = [
        "grid_no int",
        *[
            f"{param} {_SQL_TYPES[type(value)]}"
            for param, value in best.learner.settings.items()
        ],
        *[f"accuracy_{fold} double" for fold in range(TUNING_FOLDS)],
        "mean_accuracy double, best boolean, test_accuracy double, test_roc_auc double",
    ]
    return create_literal_df(spark, rows, ", ".join(schema_fields))


def score_requests(
    requests: DataFrame, bundle: ModelBundle, model_name: str
) -> DataFrame:
    """Score each request with the named model, returning nulls for invalid requests. Supports streaming DataFrames."""
    aligned = align_requests(requests, bundle.encoder, bundle.scaler)
    placeholder = F.array_repeat(F.lit(0.0), len(bundle.encoder.feature_names))
    scored = bundle.models[model_name].transform(
        aligned.withColumn("features", F.coalesce("features", placeholder))
    )
    prediction = F.when(F.col("valid"), F.col("prediction"))
    return scored.select(
        "request_id",
        "valid",
        F.when(F.col("valid"), F.col("score")).alias("probability"),
        prediction.alias("prediction"),
        map_labels(prediction, PREDICTED_OUTCOMES).alias("outcome"),
    )
