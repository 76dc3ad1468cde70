"""Salary preprocessing: outlier removal, label encoding, pay standardisation and the high-salary flag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import threshold_flag, has_multiple_values
from tabinsight.operators.frequencies import (
    code_book,
    with_appearance_order,
    label_encode,
)
from tabinsight.operators.outliers import Fences
from tabinsight.operators.quantiles import exact_quantiles
from tabinsight.operators.reshape import drop_missing_keys
from tabinsight.runtime import checkpoint, run_concurrently

PAY = "salary_in_usd"
LEVEL_CODES = {
    "experience_level": "experience_code",
    "expertise_level": "expertise_code",
}

_UNUSED_COLUMNS = ("job_title", "salary_currency")


@dataclass(frozen=True)
class PayStats:
    """Count, median, mean and population standard deviation of pay in the prepared records."""

    n: int
    median: float | None
    mean: float | None
    deviation: float | None

    @classmethod
    def of(cls, records: DataFrame) -> PayStats:
        """Compute pay statistics for the given records."""
        stddev = F.stddev_pop(PAY) * has_multiple_values(PAY).cast("int")
        return cls(
            *exact_quantiles(
                records, PAY, {"median": 0.5}, also=[F.avg(PAY), stddev]
            ).first()
        )

    def standardised(self, usd_col: str) -> Column:
        """Convert a column of USD amounts to z-scores."""
        return (F.col(usd_col) - F.lit(self.mean)) / (self.deviation or 1.0)


@dataclass(frozen=True)
class SalaryData:
    """Prepared records, their sort ``key``, and the fitted outlier fences, pay statistics and label encoding."""

    rows: DataFrame
    key: Sequence[str]
    fences: Fences
    pay: PayStats
    codes: DataFrame

    @classmethod
    def prepare(cls, records: DataFrame, key_cols: Sequence[str]) -> SalaryData:
        """Drop outliers and incomplete records, and add the level codes, ``salary_z`` and ``high_salary``.

        Outliers are detected on ``salary`` in its original currency. Levels are encoded alphabetically,
        not by seniority. The source is read once and checkpointed without its unused columns for later passes.
        """
        records = checkpoint(records.drop(*_UNUSED_COLUMNS))
        fences = Fences.exact(records, "salary")
        valid_df = drop_missing_keys(
            records.filter(fences.keeps()), [*LEVEL_CODES, PAY]
        )
        tasks = [
            partial(PayStats.of, valid_df),
            partial(code_book, valid_df, list(LEVEL_CODES), key_cols),
        ]
        stats, codes = run_concurrently(records.sparkSession, tasks)
        derived_cols = {
            "salary_z": stats.standardised(PAY),
            "high_salary": threshold_flag(PAY, stats.median),
        }
        return cls(
            label_encode(valid_df, codes, LEVEL_CODES).withColumns(derived_cols),
            key_cols,
            fences,
            stats,
            codes,
        )

    def modelling_table(self) -> DataFrame:
        """Select the key, feature and target columns used by the models."""
        return self.rows.select(
            *self.key, *LEVEL_CODES.values(), PAY, "salary_z", "high_salary"
        )

    def level_codes(self) -> DataFrame:
        """Return the level-to-code mapping, with each level's record count and order of first appearance."""
        return with_appearance_order(self.codes).select(
            "column_name",
            F.col("value").alias("level_name"),
            "code",
            F.col("n").alias("records"),
            F.col("first_row").alias("first_record_id"),
            "appearance_no",
        )
