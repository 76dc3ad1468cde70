"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from pyspark.sql.types import StructType

from tabinsight.operators.histograms import scatter_density
from tabinsight.operators.outliers import box_stats
from tabinsight.plans.perfume.fetches import get_backlog
from tabinsight.plans.salary.queries import salary_actual_vs_predicted
from tabinsight.plans.sessions.conversion import summarise_traffic_sources, visitors
from tabinsight.sources.schemas import TABLE_SCHEMAS
from tabinsight.sources.tables import create_literal_df, table_path
from tests.support.compare import assert_rows
from tests.support.tables import day


def table(spark, table_name, columns, rows):
    """Create a DataFrame with the table's schema, populating the given columns and leaving the rest null."""
    field_names = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    records = [dict(zip(columns.split(), row)) for row in rows]
    return create_literal_df(
        spark,
        [list(map(record.get, field_names)) for record in records],
        TABLE_SCHEMAS[table_name],
    )


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    values = [("wide", value) for value in (-4, 1, 3, 4, 5, 6, 7, 13, 14, None)] + [
        ("flat", 2),
        (None, 1),
    ]
    actual_df = box_stats(
        create_literal_df(spark, values, "kind string, value int"), "value", ["kind"]
    )
    assert_rows(
        actual_df,
        [
            ("wide", 9, 3.0, 5.0, 7.0, 1.0, 13.0, 2),
            ("flat", 1, 2.0, 2.0, 2.0, 2.0, 2.0, 0),
        ],
    )


def test_scatter_density_includes_max_in_last_bin_and_widens_zero_range(spark):
    points_df = create_literal_df(
        spark, [(0, 7), (1, 7), (2, 7), (4, 7), (9, None)], "x int, y int"
    )
    assert_rows(
        scatter_density(points_df, "x", "y", bins=2),
        [(0, 1, 0.0, 7.0, 2), (1, 1, 2.0, 7.0, 2)],
    )


def test_aggregates_sessions_by_visitor_and_traffic_source(spark):
    columns = "session_id visitor_id traffic_type visitor_type revenue product_related"
    duration_columns = (
        "administrative_duration informational_duration product_related_duration"
    )
    rows = [
        (2, 7, 1, "Returning_Visitor", True, 3, 0.0, 0.0, 30.0),
        (1, 7, 1, "New_Visitor", False, 4, 10.0, 0.0, 10.0),
        (3, 8, 1, None, False, None, 0.0, 0.0, None),
        (4, None, 2, "Other", True, 1, 1.0, 0.0, 5.0),
    ]
    sessions_df = table(spark, "shop_sessions", f"{columns} {duration_columns}", rows)
    assert_rows(
        visitors(sessions_df),
        [(7, 2, 1, 50.0, 7, 20.0, "New_Visitor"), (8, 1, 0, 0.0, 0, None, None)],
    )
    expected = [
        (1, 3, 75.0, 1, 100 / 3, 20.0, 100 / 3),
        (2, 1, 25.0, 1, 100.0, 5.0, 100.0),
    ]
    assert_rows(summarise_traffic_sources(sessions_df), expected)


def test_backlog_lists_urls_without_successful_fetch(spark):
    crawl_list_df = table(
        spark,
        "crawl_list",
        "entry_id url",
        enumerate(["done", "failing", "new", "failing"]),
    )
    fetches = [
        (1, "done", day(1), 200),
        (2, "done", day(2), 500),
        (3, "failing", day(3), 203),
        (4, "failing", day(1), 404),
    ]
    pages_df = table(
        spark, "product_pages", "fetch_id url fetched_at status_code", fetches
    )
    assert_rows(
        get_backlog(crawl_list_df, pages_df),
        [("failing", 1, 2, 2, 203), ("new", 2, 1, 0, None)],
    )


def test_salary_actual_vs_predicted_uses_out_of_fold_mean(spark, tmp_path):
    records = [
        (i, "Mid", "Expert", salary) for i, salary in enumerate([0, 0, 0, 0, 60])
    ]
    salaries_df = table(
        spark,
        "salary_records",
        "record_id experience_level expertise_level salary_in_usd",
        records,
    )
    salaries_df.write.parquet(table_path(str(tmp_path), "salary_records"))
    # The mean is 12 and the standard deviation is 24. Predictions are $15 for low earners and $0 for the high earner.
    expected = [
        (0, 29, -12 / 24, -10 / 24, 2.5 / 24, 3 / 24, 4),
        (29, 0, 46 / 24, 48 / 24, -12 / 24, -11.5 / 24, 1),
    ]
    assert_rows(salary_actual_vs_predicted(spark, str(tmp_path)), expected)
