"""Queries for ingesting, profiling and modelling salary records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.operators.metrics import ranked_residuals, regression_metrics
from tabinsight.operators.outliers import Fences, drop_outliers
from tabinsight.operators.profile import table_profile
from tabinsight.operators.sampling import train_test_split
from tabinsight.plans.salary import benchmarks, distribution, jobs, models
from tabinsight.plans.salary.dataset import SalaryData
from tabinsight.sources.csv_uploads import parse_csv_files
from tabinsight.sources.inference import profile_value_kinds, load_inferred_uploads
from tabinsight.sources.schemas import SALARY_FIELDS
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import read_table
from tabinsight.sources.uploads import get_valid_records

# With fewer records, LOWESS neighbourhoods are too small for a meaningful local regression.
MIN_SMOOTHED_RECORDS = 10
# Maximum fraction of type mismatches in a column before its inferred type falls back to string.
MAX_MISFITS = 0.05

_KEY = ("record_id",)


def salary_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded CSV files into one typed table, quarantining invalid files and records."""
    uploads_df = read_table(spark, data_dir, "salary_uploads")
    return jobs.ingest_salary_files(
        uploads_df, OutputFolder.fresh(spark, "salary-ingest")
    )


def salary_csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded CSV files with schema inference, and return the inference results for each column."""
    uploads_df = read_table(spark, data_dir, "salary_uploads")
    return load_inferred_uploads(
        uploads_df, OutputFolder.fresh(spark, "salary-inferred")
    )


def salary_csv_kind_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value types in each column of the uploaded CSV files, with a count and first example per type."""
    return profile_value_kinds(read_table(spark, data_dir, "salary_uploads"))


def salary_csv_lenient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded CSV files with lenient schema inference, excluding records with type mismatches."""
    output = OutputFolder.fresh(spark, "salary-lenient")
    load_inferred_uploads(
        read_table(spark, data_dir, "salary_uploads"), output, max_misfits=MAX_MISFITS
    )
    return spark.read.parquet(output.path("records"))


def salary_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full salary job on the uploaded files and return its one-row summary."""
    uploads_df = read_table(spark, data_dir, "salary_uploads")
    return jobs.write_salary_report(
        uploads_df, OutputFolder.fresh(spark, "salary-report")
    )


def salary_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type and missing value count, before any cleaning."""
    return table_profile(_records(spark, data_dir))


def salary_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop salary outliers using the 1.5 * IQR rule, keeping records with a missing salary."""
    return drop_outliers(_records(spark, data_dir), "salary")


def salary_outlier_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences from approximate quartiles, with exact counts of the records they would drop and keep."""
    records_df = _records(spark, data_dir)
    fences = Fences.approximate(records_df, "salary")
    stats = {
        "q1": fences.q1,
        "q3": fences.q3,
        "lower_fence": fences.lower,
        "upper_fence": fences.upper,
    }
    return records_df.agg(
        F.count("salary").alias("n"),
        *[F.lit(value).cast("double").alias(name) for name, value in stats.items()],
        F.count_if(~fences.keeps()).alias("dropped"),
        F.count_if(fences.keeps()).alias("kept"),
    )


def salary_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 70/30 train/test split of all records, with exact split sizes."""
    ids_df = _records(spark, data_dir).select(*_KEY)
    test_count = F.lit(math.ceil(ids_df.count() * jobs.TEST_SHARE)).cast("bigint")
    return train_test_split(ids_df, _KEY, jobs.TEST_SHARE).withColumn(
        "test_rows", test_count
    )


def salary_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table: drop outliers, label-encode levels, standardise pay and binarise it at the median."""
    return _load_prepared_salaries(spark, data_dir).modelling_table()


def salary_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table that maps codes back to experience and expertise levels."""
    return _load_prepared_salaries(spark, data_dir).level_codes()


def salary_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the prepared table, which also confirm pay has zero mean and unit variance."""
    return distribution.statistics(_load_prepared_salaries(spark, data_dir))


def salary_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of standardised pay, choosing the bin count automatically."""
    return distribution.pay_histogram(_load_prepared_salaries(spark, data_dir))


def salary_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of standardised pay, scaled to overlay its histogram."""
    return distribution.pay_density(_load_prepared_salaries(spark, data_dir))


def salary_box_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outliers of standardised pay for each experience level."""
    return distribution.boxes_by_experience(_load_prepared_salaries(spark, data_dir))


def salary_scatter_by_expertise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of standardised pay against expertise to show the overlap between levels."""
    return distribution.scatter_by_expertise(_load_prepared_salaries(spark, data_dir))


def salary_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the numeric columns of the prepared table."""
    return distribution.correlations(_load_prepared_salaries(spark, data_dir))


def salary_level_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD pay benchmarks and the high-earner percentage by year, experience and expertise."""
    return distribution.level_trends(_load_prepared_salaries(spark, data_dir))


def salary_source_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pay benchmarks between stored and uploaded records, including groups present in only one source."""
    uploaded_df = get_valid_records(
        parse_csv_files(read_table(spark, data_dir, "salary_uploads"), SALARY_FIELDS)
    )
    return benchmarks.compare_sources(_records(spark, data_dir), uploaded_df)


def salary_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress standardised pay on both level codes and return the least-squares coefficients and training metrics."""
    df = _load_prepared_salaries(spark, data_dir).rows
    model = models.fit_pay_regression(df)
    coefficients = zip(
        ("intercept", "experience_slope", "expertise_slope"),
        (model.intercept, *model.slopes.values()),
    )
    metrics_df = regression_metrics(
        df.withColumn("predicted", model.predict()), "salary_z", "predicted"
    )
    coefficient_cols = [
        F.lit(value).cast("double").alias(name) for name, value in coefficients
    ]
    return metrics_df.select("n", *coefficient_cols, "mse", "mae", "r2")


def salary_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the regression on five contiguous folds."""
    return models.cross_validate(_load_prepared_salaries(spark, data_dir))


def salary_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of actual vs. out-of-fold predicted pay to show where prediction errors occur."""
    return models.bin_actual_vs_predicted(_load_prepared_salaries(spark, data_dir))


def salary_residuals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted pay for each record, ranked by ascending actual pay."""
    df = _load_prepared_salaries(spark, data_dir).rows
    predictions_df = df.withColumn("predicted", models.fit_pay_regression(df).predict())
    return ranked_residuals(predictions_df, "salary_z", "predicted", _KEY)


def salary_residual_lowess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth out-of-fold residuals against the predictions with LOWESS to reveal non-linear bias."""
    salaries = _load_prepared_salaries(spark, data_dir)
    residual = (F.col("salary_z") - F.col("predicted")).alias("residual")
    smoothed_df = models.smooth_residuals(
        models.cross_val_predict(salaries).select(*_KEY, "predicted", residual)
    )
    return (
        smoothed_df if salaries.pay.n >= MIN_SMOOTHED_RECORDS else smoothed_df.limit(0)
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salary_records")


def _load_prepared_salaries(spark: SparkSession, data_dir: str) -> SalaryData:
    return SalaryData.prepare(_records(spark, data_dir), _KEY)
