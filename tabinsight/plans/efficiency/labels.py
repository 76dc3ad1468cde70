"""Session labels based on time spent per page type and purchase outcome.

A session is efficient if more than half of its time is spent on product pages. Efficient sessions
without a purchase suggest weak content; inefficient sessions suggest a layout that is hard to navigate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.functions.categorical import map_labels
from tabinsight.functions.numeric import above, as_number, percent
from tabinsight.operators.reshape import reindex
from tabinsight.plans.sessions.columns import DURATIONS, VISITOR_TYPES

TIME_SHARE_COLUMNS = ("prop_admin", "prop_info", "prop_product")
EFFICIENCY_THRESHOLD = 0.5

# Session categories and their display names in reports.
INEFFICIENT = 0
EFFICIENT_NO_PURCHASE = 1
EFFICIENT_PURCHASE = 2
CATEGORY_NAMES = {
    INEFFICIENT: "Inefficient",
    EFFICIENT_NO_PURCHASE: "Efficient & No Purchase",
    EFFICIENT_PURCHASE: "Efficient & Purchase",
}
CATEGORIES = tuple(CATEGORY_NAMES)

_VISITOR_COLUMNS = dict(
    zip(VISITOR_TYPES, ("returning_visitor", "new_visitor", "other_visitor"))
)


def label_sessions(sessions_df: DataFrame) -> DataFrame:
    """Add ``total_duration``, the three time shares, ``efficiency`` and ``session_category``.

    Shares are null when a duration is missing or the total is 0, and such sessions count as inefficient.
    Sessions with an unknown purchase outcome are also assigned the inefficient category.
    """
    admin, info, product = durations = [as_number(name) for name in DURATIONS]
    shares = {
        share: F.try_divide(duration, "total_duration")
        for share, duration in zip(TIME_SHARE_COLUMNS, durations)
    }
    return (
        sessions_df.withColumn("total_duration", admin + info + product)
        .withColumns(shares)
        .withColumn("efficiency", above("prop_product", EFFICIENCY_THRESHOLD))
        .withColumn(
            "session_category",
            _assign_category(F.col("efficiency") == 1, F.col("revenue")),
        )
    )


def predict_baseline() -> Column:
    """Predict the category from page counts and page value alone, without durations or the purchase outcome."""
    is_mostly_products = F.col("product_related") > F.try_add(
        "administrative", "informational"
    )
    return _assign_category(is_mostly_products, above("page_values", 0) == 1)


def categories_by_visitor_type(labelled: DataFrame) -> DataFrame:
    """Return the session count and percentage for each category, with counts by visitor type."""
    visitor_counts = [
        F.count_if(F.col("visitor_type") == value).alias(name)
        for value, name in _VISITOR_COLUMNS.items()
    ]
    counts_df = labelled.groupBy("session_category").agg(
        F.count("*").alias("sessions"), *visitor_counts
    )
    global_window = Window.partitionBy()
    return (
        reindex(counts_df, "session_category", CATEGORIES)
        .fillna(0)
        .select(
            "session_category",
            map_labels("session_category", CATEGORY_NAMES).alias("label"),
            "sessions",
            percent("sessions", F.sum("sessions").over(global_window)).alias(
                "share_pct"
            ),
            *_VISITOR_COLUMNS.values(),
            (F.col("sessions") - sum(map(F.col, _VISITOR_COLUMNS.values()))).alias(
                "unlisted_visitor"
            ),
        )
    )


def _assign_category(is_efficient: Column, has_purchase: Column) -> Column:
    category = F.when(is_efficient & has_purchase, EFFICIENT_PURCHASE).when(
        is_efficient & ~has_purchase, EFFICIENT_NO_PURCHASE
    )
    return category.otherwise(INEFFICIENT)
