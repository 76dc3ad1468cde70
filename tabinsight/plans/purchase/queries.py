"""Queries for each stage of purchase prediction: baselines, features, splits, models and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.functions.numeric import above
from tabinsight.ml.stages import with_model_scores
from tabinsight.ml.svm import SupportVectorMachine, calibrate, get_hyperplane
from tabinsight.ml.training import Learner
from tabinsight.operators import neighbours, smote
from tabinsight.operators.metrics import binary_metrics
from tabinsight.operators.reshape import unpivot_numeric, reindex, drop_missing_keys
from tabinsight.operators.sampling import contiguous_folds, train_test_split
from tabinsight.plans.purchase import models
from tabinsight.plans.purchase.dataset import (
    TEST_SHARE,
    PurchaseData,
    align_requests,
    filter_complete_sessions,
    deduplicate_requests,
)
from tabinsight.plans.sessions.columns import MEASURES
from tabinsight.runtime import make_unique_path
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import create_literal_df, read_table

CALIBRATION_FOLDS = 5


def purchase_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline rule for each measure: predict a purchase when its value is above 0."""
    predictions_df = _unpivot_measures(spark, data_dir).withColumn(
        "guess", above("value", 0)
    )
    metrics_df = binary_metrics(predictions_df, "revenue", "guess", ["feature"])
    return reindex(metrics_df, "feature", MEASURES).drop("ordinal").fillna(0)


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for complete sessions: log-transform skewed measures, one-hot encode month and visitor type."""
    data = _load_encoded_data(spark, data_dir)
    return data.rows.select(
        "session_id",
        "label",
        *[data.encoder.number(measure).alias(measure) for measure in MEASURES],
        F.col("weekend").cast("int"),
        F.array(*data.encoder.flags("month_name"))
        .cast("array<int>")
        .alias("month_flags"),
        F.array(*data.encoder.flags("visitor_type"))
        .cast("array<int>")
        .alias("visitor_flags"),
    )


def purchase_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise features to zero mean and unit variance, using a fitted scaler that is reusable on new rows."""
    return (
        _load_encoded_data(spark, data_dir)
        .scaled()
        .rows.select("session_id", "label", "features")
    )


def new_visit_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align incomplete scoring requests with the training feature layout and apply the fitted scaler."""
    data = _load_encoded_data(spark, data_dir).scaled()
    return align_requests(
        deduplicate_requests(read_table(spark, data_dir, "new_visits")),
        data.encoder,
        data.scaler,
    )


def smote_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority-class session."""
    return smote.minority_neighbours(
        _load_encoded_data(spark, data_dir).rows, "session_id", neighbours.EXACT
    )


def smote_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per minority-class session, trading a little recall for speed."""
    return smote.minority_neighbours(
        _load_encoded_data(spark, data_dir).rows, "session_id", neighbours.APPROXIMATE
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions plus enough synthetic SMOTE samples to balance the classes."""
    return smote.oversample(_load_encoded_data(spark, data_dir).rows, "session_id")


def session_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 80/20 split, stratified by label, that all holdout metrics use."""
    labels_df = filter_complete_sessions(_read_sessions(spark, data_dir)).select(
        "session_id", "label"
    )
    return train_test_split(labels_df, ["session_id"], TEST_SHARE, stratify="label")


def session_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled sessions to three stratified folds in session ID order."""
    labels_df = _read_sessions(spark, data_dir).select("session_id", "revenue")
    folds_df = contiguous_folds(
        labels_df, ["session_id"], models.TUNING_FOLDS, stratify="revenue"
    )
    return folds_df.withColumnRenamed("position", "class_position")


def train_test_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of four scaled features to compare the training and test distributions."""
    return (
        PurchaseData.encode_watched(_read_sessions(spark, data_dir))
        .split()
        .scaled()
        .split_densities()
    )


def purchase_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's purchase probability with regularised logistic regression."""
    scored_df = _fit_and_score(
        _load_encoded_data(spark, data_dir).scaled(),
        models.DEFAULT_LEARNERS[models.LOGISTIC],
    )
    return scored_df.select(
        "session_id", "label", F.col("score").alias("probability"), "prediction"
    )


def purchase_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training and test sessions with an unpruned decision tree to show how it overfits."""
    scored_df = _fit_and_score(
        _load_train_test_data(spark, data_dir), models.DEFAULT_LEARNERS[models.TREE]
    )
    return scored_df.select(
        "session_id",
        "label",
        "split",
        F.col("score").alias("probability"),
        "prediction",
    )


def purchase_svm_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM and return its weights and objective value."""
    data = _load_encoded_data(spark, data_dir).scaled()
    svm = models.DEFAULT_LEARNERS[models.SVM]
    training_set = data.training_set()
    feature_names = data.encoder.feature_names
    hyperplane = get_hyperplane(svm.fit(training_set), len(feature_names))
    objective = svm.objective(hyperplane, training_set.rows)
    weights = zip(
        ["intercept", *feature_names], [hyperplane["intercept"], *hyperplane["weights"]]
    )
    rows = [
        (name, ordinal, weight, objective)
        for ordinal, (name, weight) in enumerate(weights)
    ]
    return create_literal_df(
        spark, rows, "feature string, ordinal int, weight double, objective double"
    )


def purchase_svm_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an RBF-kernel SVM and return its margins for training and test sessions."""
    scored_df = _fit_and_score(
        _load_train_test_data(spark, data_dir), SupportVectorMachine(kernel="rbf")
    )
    return scored_df.select(
        "session_id", "label", "split", F.col("score").alias("margin"), "prediction"
    )


def purchase_svm_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibrated purchase probabilities from the linear SVM, scoring every session out of sample."""
    data = _load_train_test_data(spark, data_dir)
    training_set = data.training_set(CALIBRATION_FOLDS, dealt=True)
    calibration = calibrate(
        models.DEFAULT_LEARNERS[models.SVM], training_set, CALIBRATION_FOLDS
    )
    train_df = calibration.out_of_fold.withColumn("split", F.lit("train"))
    test_df = calibration.model.transform(data.test).withColumn(
        "fold", F.lit(None).cast("int")
    )
    columns = [
        "session_id",
        "label",
        "split",
        "fold",
        "margin",
        F.col("score").alias("probability"),
    ]
    return train_df.select(*columns).union(test_df.select(*columns))


def purchase_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search eight random forest configurations by 3-fold accuracy, then refit, save and test the best."""
    return _tune(spark, data_dir, models.FOREST)


def purchase_boosting_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search eight boosting configurations by 3-fold accuracy, then refit, save and test the best."""
    return _tune(spark, data_dir, models.BOOSTING)


def purchase_svm_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search six SVM configurations by 3-fold accuracy, then refit, save and test the best."""
    return _tune(spark, data_dir, models.SVM)


def purchase_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five untuned classifiers on the holdout set, oversampling only the training rows."""
    data = _load_encoded_data(spark, data_dir).split().balanced().scaled()
    classifiers = models.fit_all(models.DEFAULT_LEARNERS, data.training_set())
    metrics_df = models.compare(
        models.held_out_predictions(data, classifiers)
    ).withColumnsRenamed(models.METRIC_NAMES)
    long_df = metrics_df.unpivot(
        ["model", "test_rows"], list(models.METRIC_NAMES.values()), "metric", "score"
    )
    return long_df.select("model", "metric", "score", "test_rows")


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_sessions")


def _unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = drop_missing_keys(_read_sessions(spark, data_dir), ["revenue"])
    return drop_missing_keys(
        unpivot_numeric(labelled_df, MEASURES, ["revenue"], "feature"), ["value"]
    )


def _load_encoded_data(spark: SparkSession, data_dir: str) -> PurchaseData:
    return PurchaseData.encode(_read_sessions(spark, data_dir))


def _load_train_test_data(spark: SparkSession, data_dir: str) -> PurchaseData:
    return _load_encoded_data(spark, data_dir).split().scaled()


def _fit_and_score(data: PurchaseData, learner: Learner) -> DataFrame:
    return learner.fit(data.training_set()).transform(data.rows)


def _tune(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return models.tune(
        _load_train_test_data(spark, data_dir),
        name,
        models.PARAM_GRIDS[name],
        make_unique_path(spark, "purchase-models"),
    )
