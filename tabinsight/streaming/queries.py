"""Queries that run each streaming job over the full history of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tabinsight.plans.purchase.models import LOGISTIC
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import read_table
from tabinsight.streaming import jobs
from tabinsight.streaming.arrivals import replay_table


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the monthly purchase and exit-rate summary from the session stream."""
    sessions = replay_table(spark, data_dir, "shop_sessions")
    return jobs.update_monthly_summary(
        sessions, OutputFolder.fresh(spark, "live-months")
    )


def stream_daily_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily conversion and design efficiency. Late-arriving sessions count towards their start date."""
    sessions = replay_table(spark, data_dir, "shop_sessions")
    return jobs.update_daily_efficiency(
        sessions, OutputFolder.fresh(spark, "live-days")
    )


def stream_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each measure's missing count, mean, standard deviation, min and max without rereading old sessions."""
    sessions = replay_table(spark, data_dir, "shop_sessions")
    return jobs.update_session_profile(
        sessions, OutputFolder.fresh(spark, "live-profile")
    )


def stream_workbook_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming workbooks into the session table. A newer upload of a file replaces its previous rows."""
    uploads = replay_table(spark, data_dir, "session_workbooks")
    return jobs.update_workbook_sessions(
        uploads, OutputFolder.fresh(spark, "live-workbooks")
    )


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products into the perfume catalogue as pages are refetched."""
    pages = replay_table(spark, data_dir, "product_pages")
    return jobs.update_catalogue(pages, OutputFolder.fresh(spark, "live-catalogue"))
