"""Jobs that ingest salary CSV files into a typed table, write pay reports and evaluate two models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.operators.metrics import ranked_residuals, regression_metrics
from tabinsight.operators.profile import table_profile
from tabinsight.operators.roc import roc_auc, roc_curve
from tabinsight.operators.sampling import filter_split, train_test_split
from tabinsight.plans.salary import distribution, models
from tabinsight.plans.salary.dataset import SalaryData
from tabinsight.runtime import checkpoint, run_concurrently
from tabinsight.sources.csv_uploads import parse_csv_files
from tabinsight.sources.large_csv import read_large_csv
from tabinsight.sources.schemas import SALARY_FIELDS
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import create_literal_df
from tabinsight.sources.uploads import write_parsed_records

TEST_SHARE = Fraction(3, 10)

_SUMMARY_SCHEMA = (
    "records_read bigint, records_modelled bigint, lower_fence double, upper_fence double, "
    "mean_usd double, sd_usd double, median_usd double, cv_r2 double, cv_mae double, cv_mse double, "
    "test_rows bigint, roc_auc double, test_r2 double, test_mae double, test_mse double"
)


def ingest_salary_files(uploads: DataFrame, output: OutputFolder) -> DataFrame:
    """Parse uploaded CSV files into the ``records`` and ``quarantine`` tables, and return ``records``."""
    return write_parsed_records(
        parse_csv_files(uploads, SALARY_FIELDS), "record_no", output, "records"
    )


def load_salary_csv(path: str, output: OutputFolder) -> DataFrame:
    """Load a CSV file of any size into ``records`` and ``quarantine``; return ``records``, numbered in file order."""
    parsed_df = read_large_csv(output.spark, path, SALARY_FIELDS)
    tables = {
        "records": lambda: parsed_df.filter(F.isnull("reason")).drop("reason"),
        "quarantine": lambda: parsed_df.filter(F.isnotnull("reason")).select(
            "row_no", "reason"
        ),
    }
    return output.write_tables(tables)["records"]


def write_salary_csv_report(path: str, output: OutputFolder) -> DataFrame:
    """Write the full salary report from a CSV file of any size, and return the one-row summary."""
    return _write_report(
        load_salary_csv(path, output).withColumnRenamed("row_no", "record_no"),
        ("record_no",),
        output,
    )


def write_salary_report(uploads: DataFrame, output: OutputFolder) -> DataFrame:
    """Ingest and prepare the salaries, write every report and model table, and return the one-row summary."""
    return _write_report(
        ingest_salary_files(uploads, output), ("upload_id", "record_no"), output
    )


def _write_report(
    records: DataFrame, key_cols: Sequence[str], output: OutputFolder
) -> DataFrame:
    salaries = SalaryData.prepare(records, key_cols)
    salaries = replace(salaries, rows=output.write_table("prepared", salaries.rows))
    report_tables = {
        "histogram": partial(distribution.pay_histogram, salaries),
        "density": partial(distribution.pay_density, salaries),
        "boxes": partial(distribution.boxes_by_experience, salaries),
        "statistics": partial(distribution.statistics, salaries),
        "scatter": partial(distribution.scatter_by_expertise, salaries),
        "correlations": partial(distribution.correlations, salaries),
        "missing_counts": partial(table_profile, records.drop(*key_cols)),
        "level_codes": salaries.level_codes,
    }
    tasks = [
        partial(_write_model_tables, records, salaries, output),
        partial(output.write_tables, report_tables),
    ]
    return run_concurrently(output.spark, tasks)[0]


def _write_model_tables(
    records: DataFrame, salaries: SalaryData, output: OutputFolder
) -> DataFrame:
    """Fit both models on the training set, write their test set evaluation tables, and return the summary."""
    split_df = train_test_split(salaries.modelling_table(), salaries.key, TEST_SHARE)
    train_df = filter_split(split_df, "train")
    test_df = filter_split(split_df, "test").withColumn(
        "predicted", models.fit_pay_regression(train_df).predict()
    )
    test_df = checkpoint(
        models.with_high_pay_probability(test_df, models.high_pay_counts(train_df))
    )
    tables = {
        "residual_curve": partial(_compute_residual_curve, test_df),
        "summary": partial(_build_summary, records, salaries, test_df),
        "roc_curve": partial(roc_curve, test_df, "high_salary", "probability"),
        "residuals": lambda: ranked_residuals(
            test_df, "salary_z", "predicted", salaries.key
        ).orderBy("row_no"),
    }
    return output.write_tables(tables)["summary"]


def _compute_residual_curve(tested: DataFrame) -> DataFrame:
    residuals_df = tested.select(
        "predicted", (F.col("salary_z") - F.col("predicted")).alias("residual")
    )
    return (
        models.smooth_residuals(residuals_df)
        .groupBy("predicted", "smoothed")
        .agg(F.count("*").alias("records"))
    )


def _build_summary(
    records: DataFrame, salaries: SalaryData, tested: DataFrame
) -> DataFrame:
    input_count, cv_metrics, auc, test_metrics = run_concurrently(
        records.sparkSession,
        [
            records.count,
            lambda: models.cross_validate(salaries)
            .filter(F.col("fold") == "mean")
            .select(*models.METRICS)
            .first(),
            lambda: roc_auc(tested, "high_salary", "probability").first().roc_auc,
            lambda: regression_metrics(tested, "salary_z", "predicted")
            .select(*models.METRICS)
            .first(),
        ],
    )
    fences, pay = salaries.fences, salaries.pay
    stats = (pay.n, fences.lower, fences.upper, pay.mean, pay.deviation, pay.median)
    row = (
        input_count,
        *stats,
        *(cv_metrics or [None] * len(models.METRICS)),
        math.ceil(pay.n * TEST_SHARE),
        auc,
        *test_metrics,
    )
    return create_literal_df(records.sparkSession, [row], _SUMMARY_SCHEMA)
