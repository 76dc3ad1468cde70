"""Salary models: a high-pay classifier on expertise, and a linear regression on experience and expertise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.ml.least_squares import (
    LinearFit,
    fit_least_squares,
    predict_out_of_fold,
)
from tabinsight.ml.logistic import Logistic
from tabinsight.operators.histograms import scatter_density
from tabinsight.operators.lowess import robust_lowess
from tabinsight.operators.metrics import regression_metrics
from tabinsight.operators.sampling import contiguous_folds
from tabinsight.plans.salary.dataset import LEVEL_CODES, PAY, SalaryData
from tabinsight.runtime import checkpoint

PREDICTORS = tuple(LEVEL_CODES.values())
FOLDS = 5
METRICS = ("r2", "mae", "mse")


def high_pay_counts(df: DataFrame) -> DataFrame:
    """Count records per expertise code and high-pay flag, the sufficient statistics for the classifier."""
    return checkpoint(df.groupBy("expertise_code", "high_salary").count())


def with_high_pay_probability(df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add the high-pay ``probability`` from a logistic fit on ``high_pay_counts``; null if there is only one class."""
    features = F.array(F.col("expertise_code").cast("double"))
    model = Logistic().fit_counts(
        counts_df.withColumns({"features": features, "label": F.col("high_salary")}),
        "count",
    )
    if model is None:
        return df.withColumn("probability", F.lit(None).cast("double"))
    scored_df = model.transform(df.withColumn("features", features))
    return scored_df.select(*df.columns, F.col("score").alias("probability"))


def fit_pay_regression(df: DataFrame) -> LinearFit:
    """Fit a least-squares regression of standardised pay on the experience and expertise codes."""
    return fit_least_squares(df, PREDICTORS, "salary_z")


def cross_val_predict(salaries: SalaryData) -> DataFrame:
    """Assign each record a ``fold`` in key order and add its out-of-fold ``predicted`` pay."""
    folds_df = contiguous_folds(
        salaries.rows.select(*salaries.key, *PREDICTORS, PAY, "salary_z"),
        salaries.key,
        FOLDS,
    )
    return folds_df.withColumn(
        "predicted", predict_out_of_fold(folds_df, PREDICTORS, "salary_z")
    )


def cross_validate(salaries: SalaryData) -> DataFrame:
    """Return regression metrics per fold plus a 'mean' row, or no rows if any fold would be empty."""
    folds_df = regression_metrics(
        cross_val_predict(salaries), "salary_z", "predicted", ["fold"]
    )
    # Duplicate each fold's row under the "mean" key so one aggregation gives both per-fold and mean metrics.
    exploded_df = folds_df.withColumn(
        "fold", F.explode(F.array(F.col("fold").cast("string"), F.lit("mean")))
    )
    metrics_df = exploded_df.groupBy("fold").agg(
        F.sum("n").alias("records"), *[F.avg(c).alias(c) for c in METRICS]
    )
    return metrics_df if salaries.pay.n >= FOLDS else metrics_df.limit(0)


def bin_actual_vs_predicted(salaries: SalaryData) -> DataFrame:
    """Return a 2D histogram of actual vs. out-of-fold predicted pay z-scores, or no rows if any fold would be empty."""
    # Predictions from integer codes can fall exactly on a bin edge. Round so floating-point error can't change the bin.
    rounded_df = cross_val_predict(salaries).withColumn(
        "predicted", F.rint(F.col("predicted") * 2**36) / 2**36
    )
    bins_df = scatter_density(rounded_df, PAY, "predicted", upper_edges=True)
    histogram_df = bins_df.withColumns(
        {edge: salaries.pay.standardised(edge) for edge in ("x_lo", "x_hi")}
    ).toDF(
        "actual_bin",
        "predicted_bin",
        "actual_lo",
        "actual_hi",
        "predicted_lo",
        "predicted_hi",
        "records",
    )
    return histogram_df if salaries.pay.n >= FOLDS else histogram_df.limit(0)


def smooth_residuals(residuals_df: DataFrame) -> DataFrame:
    """Add ``detrended`` (residuals minus their linear trend) and ``smoothed`` (a LOWESS fit of the remaining bias)."""
    residuals_df = checkpoint(residuals_df)
    trend = fit_least_squares(residuals_df, ["predicted"], "residual").predict()
    return robust_lowess(
        residuals_df.withColumn("detrended", F.col("residual") - trend),
        "predicted",
        "detrended",
    )
