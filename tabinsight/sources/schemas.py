"""Schema definitions for all inputs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class Field(NamedTuple):
    """A mapping from a header in an uploaded file to a column name and type in the target table."""

    header: str
    name: str
    type: str


# The columns of a session workbook.
SESSION_FIELDS = (
    Field("Administrative", "administrative", "bigint"),
    Field("Administrative_Duration", "administrative_duration", "double"),
    Field("Informational", "informational", "bigint"),
    Field("Informational_Duration", "informational_duration", "double"),
    Field("ProductRelated", "product_related", "bigint"),
    Field("ProductRelated_Duration", "product_related_duration", "double"),
    Field("BounceRates", "bounce_rates", "double"),
    Field("ExitRates", "exit_rates", "double"),
    Field("PageValues", "page_values", "double"),
    Field("SpecialDay", "special_day", "double"),
    Field("Month", "month_name", "string"),
    Field("OperatingSystems", "operating_systems", "bigint"),
    Field("Browser", "browser", "bigint"),
    Field("Region", "region_code", "bigint"),
    Field("TrafficType", "traffic_type", "bigint"),
    Field("VisitorType", "visitor_type", "string"),
    Field("Weekend", "weekend", "boolean"),
    Field("Revenue", "revenue", "boolean"),
)

# The columns of a salary CSV file.
SALARY_FIELDS = (
    Field("Job Title", "job_title", "string"),
    Field("Experience Level", "experience_level", "string"),
    Field("Expertise Level", "expertise_level", "string"),
    Field("Salary", "salary", "bigint"),
    Field("Salary Currency", "salary_currency", "string"),
    Field("Salary in USD", "salary_in_usd", "bigint"),
    Field("Year", "pay_year", "int"),
)


def columns_ddl(fields: Sequence[Field]) -> str:
    """Format ``fields`` as a DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


UPLOAD_SCHEMA = (
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, file_bytes binary"
)
FETCH_SCHEMA = "fetch_id bigint, url string, layout string, fetched_at timestamp_ntz, status_code int, html string"

TABLE_SCHEMAS = {
    "shop_sessions": (
        "session_id bigint, visitor_id bigint, started_at timestamp_ntz, received_at timestamp_ntz, "
        + columns_ddl(SESSION_FIELDS)
    ),
    "session_workbooks": UPLOAD_SCHEMA,
    "new_visits": (
        "request_id bigint, requested_at timestamp_ntz, "
        "features array<struct<feature: string, amount: double>>"
    ),
    "salary_records": "record_id bigint, " + columns_ddl(SALARY_FIELDS),
    "salary_uploads": UPLOAD_SCHEMA,
    "product_pages": FETCH_SCHEMA,
    "seller_pages": FETCH_SCHEMA,
    "crawl_list": "entry_id bigint, url string, layout string",
    "allergen_terms": "term string, allergen string",
    "pages": "page_id bigint, url string, html string",
}
