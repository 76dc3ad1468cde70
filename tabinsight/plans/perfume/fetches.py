"""Crawl status computed from fetch metadata, without reading the page bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.operators.alignment import FOUND_IN, align_rows, only_side


def is_successful() -> Column:
    """Return whether a fetch has HTTP status 200. Other 2xx responses may contain a partial or cached page."""
    return F.col("status_code").eqNullSafe(200)


def recency_key() -> Column:
    """Return the sort key for a page's fetches: fetch time, with ties broken by insertion order."""
    return F.struct("fetched_at", "fetch_id")


def get_failed_fetches(pages_df: DataFrame) -> DataFrame:
    """Return the fetches whose status code is null or not 200."""
    return pages_df.filter(~is_successful()).select(
        "fetch_id", "url", "layout", "status_code"
    )


def get_backlog(crawl_list_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return the crawl list URLs with no successful fetch, with their attempt count and last status code.

    Both sides are aggregated to one row per URL first, so a frequently fetched page cannot skew the join.
    """
    attempts_df = pages_df.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.max_by("status_code", recency_key()).alias("last_status_code"),
        F.bool_or(is_successful()).alias("done"),
    )
    pending_df = (
        _deduplicate_crawl_list(crawl_list_df)
        .join(attempts_df, "url", "left")
        .filter(~F.col("done").eqNullSafe(True))
    )
    return pending_df.drop("done").fillna(0, ["attempts"])


def audit_fetches(crawl_list_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Full outer join the fetches to the crawl list on URL, flagging unlisted fetches and URLs never fetched."""
    fetches_df = pages_df.select("url", "fetch_id", "status_code")
    return align_rows(
        fetches_df,
        _deduplicate_crawl_list(crawl_list_df),
        ["url"],
        ("fetched", "listed"),
    ).withColumn(FOUND_IN, only_side())


def _deduplicate_crawl_list(crawl_list_df: DataFrame) -> DataFrame:
    return crawl_list_df.groupBy("url").agg(
        F.min("entry_id").alias("first_entry_id"), F.count("*").alias("times_listed")
    )
