"""Pay distributions, overall and by level. Bins and quartiles are computed on the exact USD amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.operators.correlation import correlation_matrix
from tabinsight.operators.density import density_curve
from tabinsight.operators.histograms import choose_bin_count, histogram, scatter_density
from tabinsight.operators.outliers import box_stats
from tabinsight.operators.profile import describe
from tabinsight.operators.quantiles import QUARTILES, exact_quantiles
from tabinsight.operators.reshape import numeric_columns
from tabinsight.plans.salary.dataset import LEVEL_CODES, PAY, SalaryData


def statistics(salaries: SalaryData) -> DataFrame:
    """Compute summary statistics for each numeric, non-key column of the prepared table."""
    return describe(salaries.rows, numeric_columns(salaries.rows.drop(*salaries.key)))


def correlations(salaries: SalaryData) -> DataFrame:
    """Compute Pearson correlations between the level codes, standardised pay, raw salary and year."""
    return correlation_matrix(
        salaries.rows, [*LEVEL_CODES.values(), "salary_z", "salary", "pay_year"]
    )


def pay_histogram(salaries: SalaryData) -> DataFrame:
    """Compute a histogram of standardised pay, choosing the bin count automatically."""
    return histogram(
        salaries.rows, PAY, bins=choose_bin_count(salaries.rows, PAY)
    ).select(
        "bin",
        salaries.pay.standardised("bin_lo").alias("z_lo"),
        salaries.pay.standardised("bin_hi").alias("z_hi"),
        F.col("n").alias("records"),
    )


def pay_density(salaries: SalaryData) -> DataFrame:
    """Estimate the density of standardised pay, with ``scaled_count`` for overlaying it on the histogram."""
    window = Window.partitionBy()
    bin_width = (F.max("x").over(window) - F.min("x").over(window)) / choose_bin_count(
        salaries.rows, PAY
    )
    scaled_count = (F.col("density") * F.col("n") * bin_width).alias("scaled_count")
    return density_curve(salaries.rows, "salary_z", cut=0).select(
        "point", "x", "bandwidth", "density", scaled_count
    )


def boxes_by_experience(salaries: SalaryData) -> DataFrame:
    """Compute box plot statistics of standardised pay for each experience level."""
    stats_df = box_stats(salaries.rows, PAY, ["experience_code", "experience_level"])
    usd_cols = (*QUARTILES, "whisker_lo", "whisker_hi")
    return stats_df.withColumns(
        {name: salaries.pay.standardised(name) for name in usd_cols}
    )


def scatter_by_expertise(salaries: SalaryData) -> DataFrame:
    """Compute a 2D histogram of expertise code against standardised pay."""
    bins_df = scatter_density(salaries.rows, "expertise_code", PAY).withColumn(
        "y_lo", salaries.pay.standardised("y_lo")
    )
    return bins_df.toDF("expertise_bin", "pay_bin", "expertise_lo", "z_lo", "records")


def level_trends(salaries: SalaryData) -> DataFrame:
    """Compute the mean and quartiles of USD pay and the high-earner percentage by year, experience and expertise."""
    group_cols = ["pay_year", *LEVEL_CODES]
    quantiles = {f"{name}_usd": probability for name, probability in QUARTILES.items()}
    agg_exprs = [
        F.avg(PAY).alias("mean_usd"),
        (100 * F.avg("high_salary")).alias("high_salary_pct"),
    ]
    trends_df = exact_quantiles(salaries.rows, PAY, quantiles, group_cols, agg_exprs)
    return trends_df.select(
        *group_cols,
        F.col("n").alias("records"),
        "mean_usd",
        *quantiles,
        "high_salary_pct",
    )
