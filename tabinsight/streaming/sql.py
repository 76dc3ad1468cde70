"""DuckDB reference queries for the expected output of the session streams after a full table replay."""

from tabinsight.plans.efficiency.sql import LABELLED
from tabinsight.plans.sessions.columns import MEASURES
from tabinsight.plans.sessions.sql import CONVERSION, MONTHLY_SUMMARY, PURCHASES
from tabinsight.plans.sql import listed, unpivot

STREAM_MONTHLY_SUMMARY = MONTHLY_SUMMARY

STREAM_DAILY_EFFICIENCY = f"""
SELECT started_at::DATE AS session_date, count(*) AS sessions, count(*) FILTER (session_category = 0) AS inefficient,
       count(*) FILTER (session_category = 1) AS efficient_no_purchase,
       count(*) FILTER (session_category = 2) AS efficient_purchase, {PURCHASES}, {CONVERSION}
FROM {LABELLED} WHERE started_at IS NOT NULL GROUP BY session_date"""

STREAM_SESSION_PROFILE = f"""
SELECT column_name, count(x) AS n, count(session_id) - count(x) AS missing, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, max(x) AS maximum
FROM {listed("column_name", MEASURES)} LEFT JOIN {unpivot("shop_sessions", MEASURES, "session_id")} USING (column_name)
GROUP BY column_name"""
