"""Queries that measure how efficiently the stored sessions reached product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabinsight.operators.metrics import classification_report, confusion_matrix
from tabinsight.plans.efficiency import jobs, labels
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import read_table


def design_efficiency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full site-design job and return each session's category probabilities."""
    sessions_df = read_table(spark, data_dir, "shop_sessions")
    return jobs.assess_design(
        sessions_df, OutputFolder.fresh(spark, "design-efficiency")
    )


def session_efficiency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time share per page type, efficiency flag and category."""
    columns = [
        "session_id",
        "total_duration",
        *labels.TIME_SHARE_COLUMNS,
        "efficiency",
        "session_category",
    ]
    return _load_labelled_sessions(spark, data_dir).select(*columns)


def session_category_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and percentage for each category, with counts by visitor type."""
    return labels.categories_by_visitor_type(_load_labelled_sessions(spark, data_dir))


def efficiency_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the baseline, which predicts the category from page counts and page value."""
    matrix_df = confusion_matrix(
        _load_baseline_predictions(spark, data_dir),
        "session_category",
        "guess",
        labels.CATEGORIES,
    )
    return matrix_df.withColumnRenamed("n", "sessions")


def efficiency_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's precision, recall and F1, per category and averaged."""
    return classification_report(
        _load_baseline_predictions(spark, data_dir), "session_category", "guess"
    )


def _load_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_sessions(read_table(spark, data_dir, "shop_sessions"))


def _load_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_labelled_sessions(spark, data_dir).withColumn(
        "guess", labels.predict_baseline()
    )
