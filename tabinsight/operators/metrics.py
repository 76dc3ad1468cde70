"""Model evaluation metrics. Rows with a missing actual or predicted value are skipped."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import as_number, ratio_or_zero, has_multiple_values
from tabinsight.operators.ordering import number_rows
from tabinsight.operators.reshape import drop_missing_keys
from tabinsight.sources.tables import create_literal_df

BINARY_COUNTS = ("tn", "fp", "fn", "tp")


def binary_metrics(
    frame: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per group. The positive class is true or 1."""
    y_true = F.col(actual).cast("boolean")
    y_pred = F.col(predicted).cast("boolean")
    conditions = (
        ~y_true & ~y_pred,
        ~y_true & y_pred,
        y_true & ~y_pred,
        y_true & y_pred,
    )
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in zip(BINARY_COUNTS, conditions)
    ]
    tn, fp, fn, tp = map(F.col, BINARY_COUNTS)
    metrics = {
        "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
    return drop_missing_keys(frame, by).groupBy(*by).agg(*counts).withColumns(metrics)


def confusion_matrix(
    frame: DataFrame, actual: str, predicted: str, classes: Sequence[int]
) -> DataFrame:
    """Return the count ``n`` for every (``actual``, ``predicted``) pair of ``classes``, including zero counts."""
    pairs_df = frame.select(
        F.col(actual).cast("int").alias("actual"),
        F.col(predicted).cast("int").alias("predicted"),
    )
    valid_df = pairs_df.filter(
        F.col("actual").isin(*classes) & F.col("predicted").isin(*classes)
    )
    counts_df = valid_df.groupBy("actual", "predicted").agg(F.count("*").alias("n"))
    grid_df = create_literal_df(
        frame.sparkSession,
        itertools.product(classes, classes),
        "actual int, predicted int",
    )
    return grid_df.join(F.broadcast(counts_df), ["actual", "predicted"], "left").fillna(
        0, ["n"]
    )


def classification_report(frame: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    pairs_df = drop_missing_keys(
        frame.select(actual, predicted).toDF("actual", "predicted"),
        ["actual", "predicted"],
    )
    counts_df = pairs_df.groupBy("actual", "predicted").count()
    exploded_df = counts_df.withColumn(
        "entry", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )
    is_actual = F.col("entry") == F.col("actual")
    is_predicted = F.col("entry") == F.col("predicted")
    support, num_predicted, true_positives = (
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    per_class_df = exploded_df.groupBy(
        F.col("entry").cast("string").alias("entry")
    ).agg(
        ratio_or_zero(true_positives, num_predicted).alias("precision"),
        ratio_or_zero(true_positives, support).alias("recall"),
        ratio_or_zero(2 * true_positives, support + num_predicted).alias("f1"),
        support.alias("support"),
    )

    metrics = ("precision", "recall", "f1")
    total = F.coalesce(F.sum("support"), F.lit(0))
    weighted_avgs = [
        ratio_or_zero(F.sum(F.col(metric) * F.col("support")), total)
        for metric in metrics
    ]
    null_metric = F.lit(None).cast("double")
    summaries = {
        # Accuracy equals the recall weighted by support.
        "accuracy": [null_metric, null_metric, weighted_avgs[1]],
        "macro avg": [ratio_or_zero(F.sum(metric), F.count("*")) for metric in metrics],
        "weighted avg": weighted_avgs,
    }
    summary_rows = [
        F.struct(
            *[
                value.alias(name)
                for name, value in zip(
                    per_class_df.columns, [F.lit(entry), *values, total]
                )
            ]
        )
        for entry, values in summaries.items()
    ]
    return per_class_df.unionByName(
        per_class_df.agg(F.array(*summary_rows).alias("rows")).select(F.inline("rows"))
    )


def regression_metrics(
    frame: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mse``, ``mae`` and ``r2`` per group. ``r2`` is null if the actual values are constant."""
    y_true = as_number(actual)
    errors_df = frame.select(
        *by, y_true.alias("_truth"), (y_true - as_number(predicted)).alias("_error")
    )
    mse = F.avg(F.col("_error") * F.col("_error"))
    return (
        drop_missing_keys(errors_df, [*by, "_error"])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            mse.alias("mse"),
            F.avg(F.abs("_error")).alias("mae"),
            F.when(
                has_multiple_values("_truth"),
                1 - F.try_divide(mse, F.var_pop("_truth")),
            ).alias("r2"),
        )
    )


def ranked_residuals(
    frame: DataFrame, actual: str, predicted: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``actual``, ``predicted``, ``residual`` and a zero-based ``row_no`` ordered by actual, then key."""
    pairs_df = frame.select(
        *key_cols, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")
    )
    residual = (F.col("actual") - F.col("predicted")).alias("residual")
    return number_rows(pairs_df, ["actual", *key_cols]).select(
        *key_cols, "row_no", "actual", "predicted", residual
    )
