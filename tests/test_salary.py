"""Tests for the salary models and the end-to-end salary job against reference implementations."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tabinsight.plans.salary import jobs, queries
from tabinsight.sources.schemas import SALARY_FIELDS
from tabinsight.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import as_pandas


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def prepared(spark, data_dir):
    return as_pandas(queries.salary_prepare(spark, data_dir), "record_id")


def predictions(train, test):
    design_matrices = [
        pdf[["experience_code", "expertise_code"]].assign(one=1.0).to_numpy()
        for pdf in (train, test)
    ]
    weights = np.linalg.lstsq(design_matrices[0], train.salary_z, rcond=None)[0]
    return (design_matrices[1] * weights).sum(axis=1)


def fold_predictions(pdf):
    return [
        predictions(pdf.drop(fold), pdf.loc[fold])
        for fold in np.array_split(pdf.index, 5)
    ]


def test_density_curve_matches_reference_and_is_scaled_to_histogram(
    spark, data_dir, prepared
):
    actual = as_pandas(queries.salary_density_curve(spark, data_dir), "point")
    bandwidth, expected = brute_force.density(prepared.salary_z, actual.x)
    first_bin = queries.salary_histogram_auto(spark, data_dir).first()
    np.testing.assert_allclose(
        actual.x,
        np.linspace(prepared.salary_z.min(), prepared.salary_z.max(), 200),
        atol=1e-9,
    )
    np.testing.assert_allclose(actual.bandwidth, bandwidth)
    np.testing.assert_allclose(actual.density, expected, atol=expected.max() / 1_000)
    np.testing.assert_allclose(
        actual.scaled_count,
        actual.density * len(prepared) * (first_bin.z_hi - first_bin.z_lo),
    )


def test_lowess_of_out_of_fold_residuals_matches_reference(spark, data_dir, prepared):
    predicted = np.concatenate(fold_predictions(prepared))
    residual = prepared.salary_z - predicted
    detrended = residual - np.polyval(np.polyfit(predicted, residual, 1), predicted)
    expected = np.column_stack(
        [predicted, residual, detrended, brute_force.lowess(predicted, detrended)]
    )
    actual = as_pandas(queries.salary_residual_lowess(spark, data_dir), "record_id")
    np.testing.assert_allclose(actual.drop(columns="record_id"), expected, atol=1e-6)


def test_approximate_outlier_fences_and_exact_split_size(spark, data_dir):
    salary = pd.read_parquet(f"{data_dir}/salary_records.parquet").salary
    actual = queries.salary_outlier_fences_approx(spark, data_dir).first()
    for quantile, estimate in ((0.25, actual.q1), (0.75, actual.q3)):
        assert (salary < estimate).sum() <= (quantile + 0.001) * actual.n + 1
        assert (salary <= estimate).sum() >= (quantile - 0.001) * actual.n - 1
    outlier_count = (
        (salary < actual.lower_fence) | (salary > actual.upper_fence)
    ).sum()
    assert (actual.n, actual.dropped, actual.kept) == (
        salary.count(),
        outlier_count,
        len(salary) - outlier_count,
    )

    split = as_pandas(queries.salary_random_split(spark, data_dir))
    assert len(split) == len(salary)
    assert {(split.split == "test").sum(), *split.test_rows} == {
        math.ceil(3 * len(salary) / 10)
    }


def test_salary_job_end_to_end_from_single_csv(spark, small_dir, tmp_path, output):
    records = pd.read_parquet(
        f"{small_dir}/salary_records.parquet", dtype_backend="pyarrow"
    ).sort_values("record_id")
    headers = [field.header for field in SALARY_FIELDS]
    records.drop(columns="record_id").to_csv(
        tmp_path / "pay.csv", index=False, header=headers
    )
    summary = jobs.write_salary_csv_report(str(tmp_path / "pay.csv"), output).first()
    expected = (
        queries.salary_cross_validation(spark, small_dir).where("fold = 'mean'").first()
    )
    assert (summary.records_read, summary.records_modelled) == (
        len(records),
        expected.records,
    )
    assert summary.cv_mse == pytest.approx(expected.mse)


def test_salary_job_end_to_end(spark, medium_dir, output):
    summary = jobs.write_salary_report(
        read_table(spark, medium_dir, "salary_uploads"), output
    ).first()
    tables = {
        name: pd.read_parquet(output.path(name)) for name in os.listdir(output.root)
    }
    assert len(tables) == 15 and not any(table.empty for table in tables.values())

    key_cols = ["upload_id", "record_no"]
    records = tables["records"]
    prepared_rows = tables["prepared"].set_index(key_cols).sort_index()
    q1, q3 = records.salary.quantile([0.25, 0.75])
    lower_fence = q1 - 1.5 * (q3 - q1)
    upper_fence = q3 + 1.5 * (q3 - q1)
    inliers = records[
        records.salary.isna() | records.salary.between(lower_fence, upper_fence)
    ]
    salaries = inliers.dropna(
        subset=["experience_level", "expertise_level"]
    ).salary_in_usd.dropna()
    assert summary[:7] == pytest.approx(
        (
            len(records),
            len(salaries),
            lower_fence,
            upper_fence,
            salaries.mean(),
            salaries.std(ddof=0),
            salaries.median(),
        )
    )

    def compute_metrics(actual, predicted):
        errors = actual - predicted
        return (
            1 - (errors**2).mean() / actual.var(),
            np.abs(errors).mean(),
            (errors**2).mean(),
        )

    fold_metrics = map(
        compute_metrics,
        np.array_split(prepared_rows.salary_z.to_numpy(), 5),
        fold_predictions(prepared_rows.reset_index()),
    )
    assert summary[7:10] == pytest.approx(np.mean(list(fold_metrics), axis=0))

    test = prepared_rows.loc[tables["residuals"].set_index(key_cols).index]
    train = prepared_rows.drop(test.index)
    model = brute_force.logistic_model(train[["expertise_code"]], train.high_salary)
    auc = brute_force.roc_auc(
        test.high_salary, model(test[["expertise_code"]]).round(12)
    )
    assert summary[10:] == pytest.approx(
        (
            len(test),
            auc,
            *compute_metrics(test.salary_z.to_numpy(), predictions(train, test)),
        )
    )
    assert (
        len(test) == math.ceil(3 * len(prepared_rows) / 10)
        and tables["residuals"].actual.is_monotonic_increasing
    )
