"""Jobs that ingest uploaded workbooks into a typed session table and write the report tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tabinsight.operators import profile
from tabinsight.operators.correlation import correlation_matrix
from tabinsight.plans.sessions import behaviour, conversion
from tabinsight.plans.sessions.columns import (
    NUMERIC_COLUMNS,
    NUMERIC_AND_BOOLEAN_COLUMNS,
)
from tabinsight.sources.schemas import SESSION_FIELDS
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.uploads import write_parsed_records
from tabinsight.sources.workbooks import parse_workbooks

_WORKBOOK_ROW_KEY = ("upload_id", "sheet_row")


def ingest_workbooks(uploads: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the ``sessions`` and ``quarantine`` tables from uploaded workbooks and return ``sessions``."""
    return write_parsed_records(
        parse_workbooks(uploads, SESSION_FIELDS), "sheet_row", output, "sessions"
    )


def write_session_report(uploads: DataFrame, output: OutputFolder) -> DataFrame:
    """Ingest the workbooks, write all descriptive report tables and return the conversion table."""
    sessions = ingest_workbooks(uploads, output)
    table_builders = {
        "statistics": partial(profile.describe, sessions, NUMERIC_COLUMNS),
        "page_value_boxes": partial(behaviour.page_value_boxes, sessions),
        "value_shares": partial(behaviour.segment_shares, sessions, _WORKBOOK_ROW_KEY),
        "histograms": partial(behaviour.histograms, sessions),
        "exit_rate_scatter": partial(behaviour.exit_rate_grid, sessions),
        "correlations": partial(
            correlation_matrix, sessions, NUMERIC_AND_BOOLEAN_COLUMNS
        ),
        "profile": partial(profile.table_profile, sessions.drop(*_WORKBOOK_ROW_KEY)),
        "skewness_kurtosis": partial(
            profile.shape_statistics, sessions, NUMERIC_AND_BOOLEAN_COLUMNS
        ),
        "conversion": partial(conversion.conversion_table, sessions),
        "purchases_by_visitor_type": partial(
            conversion.outcomes_by_visitor_type, sessions
        ),
        "purchases_by_day_type": partial(conversion.outcomes_by_day_type, sessions),
        "purchases_by_month": partial(
            conversion.as_calendar, conversion.aggregate_monthly_totals(sessions)
        ),
        "page_visits": partial(behaviour.visits_by_outcome, sessions),
    }
    return output.write_tables(table_builders)["conversion"]
