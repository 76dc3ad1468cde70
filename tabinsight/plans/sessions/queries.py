"""Query entry points for session analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabinsight.operators import profile
from tabinsight.operators.correlation import correlation_matrix
from tabinsight.operators.ordering import top_n_rows
from tabinsight.operators.reshape import nan_to_null
from tabinsight.plans.sessions import behaviour, conversion, jobs
from tabinsight.plans.sessions.columns import (
    MEASURES,
    NUMERIC_COLUMNS,
    NUMERIC_AND_BOOLEAN_COLUMNS,
)
from tabinsight.sources.schemas import SESSION_FIELDS
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import read_table

PREVIEW_ROWS = 100


def session_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded workbooks into one typed table and quarantine invalid files."""
    uploads = read_table(spark, data_dir, "session_workbooks")
    return jobs.ingest_workbooks(uploads, OutputFolder.fresh(spark, "session-ingest"))


def session_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full descriptive report from the uploaded workbooks and return its conversion table."""
    uploads = read_table(spark, data_dir, "session_workbooks")
    return jobs.write_session_report(
        uploads, OutputFolder.fresh(spark, "session-report")
    )


def session_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 sessions by ``session_id`` as a preview of the loaded data."""
    preview = top_n_rows(_read_sessions(spark, data_dir), ["session_id"], PREVIEW_ROWS)
    return nan_to_null(
        preview.select(
            "session_id", "row_no", *[field.name for field in SESSION_FIELDS]
        )
    )


def session_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing value count of each column."""
    return profile.table_profile(_read_sessions(spark, data_dir))


def session_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, mean, standard deviation, min, max and exact quartiles for each numeric column."""
    return profile.describe(_read_sessions(spark, data_dir), NUMERIC_COLUMNS)


def session_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of each measure in a single scan, within 0.1% rank error."""
    return profile.percentile_estimates(
        _read_sessions(spark, data_dir), MEASURES, [1, 25, 50, 75, 99]
    )


def session_skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness and excess kurtosis per column to identify measures that need a log transform."""
    return profile.shape_statistics(
        _read_sessions(spark, data_dir), NUMERIC_AND_BOOLEAN_COLUMNS
    )


def session_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the numeric and boolean columns."""
    return correlation_matrix(
        _read_sessions(spark, data_dir), NUMERIC_AND_BOOLEAN_COLUMNS
    )


def session_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each numeric column."""
    return behaviour.histograms(_read_sessions(spark, data_dir))


def session_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sessions by outcome, visitor type and traffic source."""
    return behaviour.segment_shares(_read_sessions(spark, data_dir), ["session_id"])


def page_visits_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sessions to long format, with one row per session and page type."""
    visits = behaviour.page_visits(
        _read_sessions(spark, data_dir), ["session_id", "revenue", "page_values"]
    )
    return visits.select(
        "session_id", "page_type", "visit_count", "revenue", "page_values"
    )


def page_visits_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total and mean visits per page type for sessions with and without a purchase."""
    return behaviour.visits_by_outcome(_read_sessions(spark, data_dir))


def page_value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page value quartiles, whiskers and outlier counts for the sessions that visited each page type."""
    return behaviour.page_value_boxes(_read_sessions(spark, data_dir))


def exit_rate_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of visit count against exit rate for each page type."""
    return behaviour.exit_rate_grid(_read_sessions(spark, data_dir))


def conversion_by_visitor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate for each visitor type."""
    return conversion.compute_conversion_by(
        _read_sessions(spark, data_dir), "visitor_type"
    )


def visitor_purchase_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by purchase outcome for the three known visitor types."""
    return conversion.outcomes_by_visitor_type(_read_sessions(spark, data_dir))


def weekend_purchase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts, conversion rate and share of all purchases for weekdays and weekends."""
    return conversion.outcomes_by_day_type(_read_sessions(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sessions, purchases, conversion rate and exit rate for all 12 months to show seasonality."""
    return conversion.as_calendar(
        conversion.aggregate_monthly_totals(_read_sessions(spark, data_dir))
    )


def monthly_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct visitors per month and overall."""
    return conversion.estimate_monthly_visitors(_read_sessions(spark, data_dir))


def traffic_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic sources by volume, conversion rate, product page duration and design efficiency."""
    return conversion.summarise_traffic_sources(_read_sessions(spark, data_dir))


def visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions to one row per visitor for targeted marketing."""
    return conversion.visitors(_read_sessions(spark, data_dir))


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_sessions")
