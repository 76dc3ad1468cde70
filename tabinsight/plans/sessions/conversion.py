"""Conversion metrics by visitor type, day type, month, traffic source and visitor.

Sessions with a null ``revenue`` have no known outcome and are excluded from conversion rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.functions.categorical import map_labels, null_outside_domain
from tabinsight.functions.numeric import as_number, percent
from tabinsight.operators.quantiles import exact_quantiles
from tabinsight.operators.reshape import crosstab, reindex, drop_missing_keys
from tabinsight.plans.efficiency.labels import label_sessions
from tabinsight.plans.sessions.columns import DAY_TYPES, MONTHS, VISITOR_TYPES
from tabinsight.sources.tables import create_literal_df

_OUTCOME_COLUMNS = {False: "no_purchase", True: "purchase"}
# 2^16 registers give a standard error of 0.4% using 64 kB per month.
_HLL_LG_CONFIG_K = 16


def purchases() -> Column:
    """Return an aggregate expression counting sessions that ended in a purchase."""
    return F.count_if("revenue").alias("purchases")


def conversion_pct() -> Column:
    """Return an aggregate expression for purchases as a percentage of sessions with a known outcome."""
    return percent(F.count_if("revenue"), F.count("revenue")).alias("conversion_pct")


def compute_conversion_by(sessions: DataFrame, column: str) -> DataFrame:
    """Compute sessions with a known outcome, purchases and conversion rate, grouped by ``column``."""
    return (
        drop_missing_keys(sessions, [column])
        .groupBy(column)
        .agg(_known_outcome_count(), purchases(), conversion_pct())
    )


def conversion_table(sessions: DataFrame) -> DataFrame:
    """Compute conversion and exit rates overall and by visitor type, day type and month in a single scan.

    All day types and months are included, even those with no sessions.
    """
    segments = sessions.select(
        "revenue",
        "exit_rates",
        F.lit("all").alias("all"),
        "visitor_type",
        map_labels("weekend", DAY_TYPES).alias("day_type"),
        null_outside_domain("month_name", MONTHS).alias("month"),
    ).unpivot(["revenue", "exit_rates"], None, "dimension", "segment")
    required_keys = [
        ("all", "all"),
        *[("day_type", day) for day in DAY_TYPES.values()],
        *[("month", m) for m in MONTHS],
    ]
    placeholders = create_literal_df(
        sessions.sparkSession, required_keys, "dimension string, segment string"
    )
    return (
        drop_missing_keys(segments, ["segment"])
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("dimension", "segment")
        .agg(_known_outcome_count(), purchases(), conversion_pct(), _exit_rate_pct())
    )


def outcomes_by_visitor_type(sessions: DataFrame) -> DataFrame:
    """Count sessions by purchase outcome for the known visitor types, in report order."""
    return reindex(
        crosstab(sessions, "visitor_type", "revenue", _OUTCOME_COLUMNS),
        "visitor_type",
        VISITOR_TYPES,
    )


def outcomes_by_day_type(sessions: DataFrame) -> DataFrame:
    """Compute outcome counts, conversion rate and share of all purchases for weekdays and weekends."""
    purchase_count = F.zeroifnull("purchase")
    no_purchase_count = F.zeroifnull("no_purchase")
    global_window = Window.partitionBy()
    return crosstab(sessions, "weekend", "revenue", _OUTCOME_COLUMNS).select(
        map_labels("weekend", DAY_TYPES).alias("day_type"),
        "no_purchase",
        "purchase",
        percent(purchase_count, purchase_count + no_purchase_count).alias(
            "conversion_pct"
        ),
        percent("purchase", F.sum("purchase").over(global_window)).alias(
            "purchase_share_pct"
        ),
    )


def aggregate_monthly_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate outcomes, conversion rate and exit rate for each valid month with sessions. Supports streaming."""
    non_purchases = F.count_if(~F.col("revenue")).alias("non_purchases")
    by_month = sessions.filter(F.col("month_name").isin(*MONTHS)).groupBy("month_name")
    return by_month.agg(
        _known_outcome_count(),
        purchases(),
        non_purchases,
        conversion_pct(),
        _exit_rate_pct(),
    )


def as_calendar(totals: DataFrame) -> DataFrame:
    """Reindex the output of ``aggregate_monthly_totals`` to all 12 months, numbered in calendar order."""
    return reindex(totals, "month_name", MONTHS).fillna(
        0, ["sessions", "purchases", "non_purchases"]
    )


def estimate_monthly_visitors(sessions: DataFrame) -> DataFrame:
    """Count sessions and estimate distinct visitors per month and overall ('all').

    The monthly HyperLogLog sketches are merged for the total, so the table is scanned once and no IDs are shuffled.
    """
    sketches = sessions.groupBy(
        null_outside_domain("month_name", MONTHS).alias("month_name")
    ).agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_agg("visitor_id", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    periods = sketches.withColumn(
        "month_name", F.explode(F.array("month_name", F.lit("all")))
    )
    counts = periods.groupBy("month_name").agg(
        F.sum("sessions").alias("sessions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
    )
    return reindex(counts, "month_name", [*MONTHS, "all"]).drop("ordinal").fillna(0)


def summarise_traffic_sources(sessions: DataFrame) -> DataFrame:
    """Summarise volume, conversion rate, median product page duration and design efficiency per traffic type."""
    attributed_sessions = drop_missing_keys(sessions, ["traffic_type"])
    efficient_pct = (100 * F.avg("efficiency")).alias("efficient_pct")
    return _aggregate_sessions(
        label_sessions(attributed_sessions), "traffic_type", efficient_pct
    ).select(
        "traffic_type",
        "sessions",
        percent("sessions", F.lit(attributed_sessions.count())).alias("share_pct"),
        "purchases",
        "conversion_pct",
        "median_product_duration",
        "efficient_pct",
    )


def visitors(sessions: DataFrame) -> DataFrame:
    """Summarise each visitor's conversion rate, product page views and median duration, and first visitor type."""
    pages_seen = F.zeroifnull(F.sum("product_related")).alias("product_pages_seen")
    first_type = F.min_by("visitor_type", "session_id").alias("first_visitor_type")
    return _aggregate_sessions(sessions, "visitor_id", pages_seen, first_type).select(
        "visitor_id",
        "sessions",
        "purchases",
        "conversion_pct",
        "product_pages_seen",
        "median_product_duration",
        "first_visitor_type",
    )


def _aggregate_sessions(
    sessions: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    aggs = [F.count("*").alias("sessions"), purchases(), conversion_pct(), *extra_aggs]
    return exact_quantiles(
        sessions,
        "product_related_duration",
        {"median_product_duration": 0.5},
        [key],
        aggs,
    )


def _known_outcome_count() -> Column:
    return F.count("revenue").alias("sessions")


def _exit_rate_pct() -> Column:
    return (100 * F.avg(as_number("exit_rates"))).alias("exit_rate_pct")
