"""Column groups and categorical values for the session table."""

PAGE_COUNTS = ("administrative", "informational", "product_related")
DURATIONS = (
    "administrative_duration",
    "informational_duration",
    "product_related_duration",
)
MEASURES = (
    "administrative",
    "administrative_duration",
    "informational",
    "informational_duration",
    "product_related",
    "product_related_duration",
    "bounce_rates",
    "exit_rates",
    "page_values",
    "special_day",
)
CODE_COLUMNS = ("operating_systems", "browser", "region_code", "traffic_type")
NUMERIC_COLUMNS = MEASURES + CODE_COLUMNS
NUMERIC_AND_BOOLEAN_COLUMNS = (*NUMERIC_COLUMNS, "weekend", "revenue")

# Months and visitor types as spelled in the source export, in report order.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "June",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
VISITOR_TYPES = ("Returning_Visitor", "New_Visitor", "Other")

# Report labels for the values of ``revenue`` and ``weekend``.
OUTCOMES = {False: "No Purchase", True: "Purchase"}
DAY_TYPES = {False: "Weekday", True: "Weekend"}
