"""DuckDB SQL equivalents of the exact (non-approximate) session queries."""

from tabinsight.plans.efficiency.sql import LABELLED
from tabinsight.plans.sessions.columns import (
    MONTHS,
    NUMERIC_COLUMNS,
    NUMERIC_AND_BOOLEAN_COLUMNS,
    PAGE_COUNTS,
    VISITOR_TYPES,
)
from tabinsight.plans.sql import (
    axis,
    boxes,
    correlations,
    describe,
    listed,
    number,
    unpivot,
    table_profile,
)
from tabinsight.sources.schemas import SESSION_FIELDS, TABLE_SCHEMAS

PURCHASES = "count(*) FILTER (revenue) AS purchases"
CONVERSION = (
    "100 * count(*) FILTER (revenue) / nullif(count(revenue), 0) AS conversion_pct"
)

_PREVIEW_COLUMNS = ", ".join(
    f"{number(f.name)} AS {f.name}" if f.type == "double" else f.name
    for f in SESSION_FIELDS
)

SESSION_PREVIEW = f"""
SELECT session_id, (row_number() OVER (ORDER BY session_id) - 1)::INT AS row_no, {_PREVIEW_COLUMNS}
FROM shop_sessions ORDER BY session_id LIMIT 100"""

SESSION_TABLE_PROFILE = table_profile("shop_sessions", TABLE_SCHEMAS["shop_sessions"])

SESSION_DESCRIBE = describe("shop_sessions", NUMERIC_COLUMNS)

SESSION_SKEW_KURTOSIS = f"""
SELECT column_name, count(x) AS n,
       CASE WHEN n < 3 THEN NULL WHEN min(x) = max(x) THEN 0
            ELSE avg(d ** 3) / avg(d ** 2) ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN min(x) = max(x) THEN 0
            ELSE ((n + 1) * (avg(d ** 4) / avg(d ** 2) ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM {listed("column_name", NUMERIC_AND_BOOLEAN_COLUMNS)} LEFT JOIN (
    SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM {unpivot("shop_sessions", NUMERIC_AND_BOOLEAN_COLUMNS)}
) USING (column_name)
GROUP BY column_name"""

SESSION_CORRELATION_MATRIX = correlations(
    "shop_sessions", NUMERIC_AND_BOOLEAN_COLUMNS, "session_id"
)

SESSION_HISTOGRAMS = f"""
WITH binned AS (
    SELECT *, {axis("x", "PARTITION BY column_name")} FROM {unpivot("shop_sessions", NUMERIC_COLUMNS)} WHERE x IS NOT NULL
)
SELECT column_name, x_bin AS bin, x_min + x_bin * (x_max - x_min) / 30 AS bin_lo,
       x_min + (x_bin + 1) * (x_max - x_min) / 30 AS bin_hi, count(x) AS n
FROM (SELECT *, unnest(range(30))::INT AS x_bin FROM (SELECT DISTINCT column_name, x_min, x_max FROM binned))
LEFT JOIN binned USING (column_name, x_min, x_max, x_bin)
GROUP BY ALL"""

SESSION_VALUE_SHARES = """
WITH labels AS (
    SELECT session_id, 'revenue' AS column_name,
           CASE revenue WHEN true THEN 'Purchase' WHEN false THEN 'No Purchase' END AS label FROM shop_sessions
    UNION ALL SELECT session_id, 'visitor_type', visitor_type FROM shop_sessions
    UNION ALL SELECT session_id, 'traffic_type', traffic_type::VARCHAR FROM shop_sessions
),
counted AS (
    SELECT column_name, label, count(*) AS sessions, min(session_id) AS first_id,
           sum(count(*)) OVER (PARTITION BY column_name) AS filled
    FROM labels WHERE label IS NOT NULL GROUP BY column_name, label
),
rounded AS (
    SELECT *, 1000 * sessions // filled AS whole, 2 * (1000 * sessions % filled) AS rest,
           whole + (rest > filled OR (rest = filled AND whole % 2 = 1))::INT AS tenths
    FROM counted
)
SELECT column_name, label, sessions, 100 * sessions / filled AS share_pct,
       (tenths // 10) || '.' || (tenths % 10) || '%' AS share_text,
       row_number() OVER (PARTITION BY column_name ORDER BY sessions DESC, first_id)::INT AS frequency_rank
FROM rounded"""

PAGE_VISITS_LONG = f"""
SELECT session_id, column_name AS page_type, x::BIGINT AS visit_count, revenue, {number("page_values")} AS page_values
FROM {unpivot("shop_sessions", PAGE_COUNTS, "session_id, revenue, page_values")}"""

PAGE_VISITS_BY_OUTCOME = f"""
SELECT column_name AS page_type, coalesce(sum(x), 0)::BIGINT AS total_visits,
       coalesce(sum(x) FILTER (NOT revenue), 0)::BIGINT AS visits_no_purchase,
       coalesce(sum(x) FILTER (revenue), 0)::BIGINT AS visits_purchase,
       avg(x) FILTER (NOT revenue) AS mean_no_purchase, avg(x) FILTER (revenue) AS mean_purchase
FROM {listed("column_name", PAGE_COUNTS)}
LEFT JOIN {unpivot("shop_sessions", PAGE_COUNTS, "revenue")} USING (column_name)
GROUP BY ALL"""

PAGE_VALUE_BOX_STATS = f"""
WITH visited AS (
    SELECT column_name AS page_type, page_values AS x FROM {unpivot("shop_sessions", PAGE_COUNTS, "page_values")} visits
    WHERE visits.x > 0 AND NOT isnan(page_values)
) {boxes("visited", "page_type")}"""

EXIT_RATE_SCATTER_DENSITY = f"""
WITH points AS (FROM {unpivot("shop_sessions", PAGE_COUNTS, "exit_rates AS y")} WHERE NOT isnan(x + y))
SELECT column_name AS page_type, x_bin AS count_bin, y_bin AS exit_bin,
       x_min + x_bin * (x_max - x_min) / 30 AS count_lo, y_min + y_bin * (y_max - y_min) / 30 AS exit_lo,
       count(*) AS sessions
FROM (SELECT *, {axis("x", "PARTITION BY column_name")}, {axis("y", "PARTITION BY column_name")} FROM points)
GROUP BY ALL"""

CONVERSION_BY_VISITOR_TYPE = f"""
SELECT visitor_type, count(revenue) AS sessions, {PURCHASES}, {CONVERSION}
FROM shop_sessions WHERE visitor_type IS NOT NULL GROUP BY visitor_type"""

VISITOR_PURCHASE_CROSSTAB = f"""
SELECT visitor_type, ordinal, nullif(count(*) FILTER (NOT revenue), 0) AS no_purchase,
       nullif(count(*) FILTER (revenue), 0) AS purchase
FROM {listed("visitor_type", VISITOR_TYPES)} LEFT JOIN shop_sessions USING (visitor_type)
GROUP BY visitor_type, ordinal"""

WEEKEND_PURCHASE_BREAKDOWN = f"""
SELECT CASE WHEN weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       nullif(count(*) FILTER (NOT revenue), 0) AS no_purchase, nullif(count(*) FILTER (revenue), 0) AS purchase,
       {CONVERSION}, 100 * purchase / sum(purchase) OVER () AS purchase_share_pct
FROM shop_sessions WHERE weekend IS NOT NULL AND revenue IS NOT NULL GROUP BY weekend"""

MONTHLY_SUMMARY = f"""
SELECT month_name, ordinal, count(revenue) AS sessions, {PURCHASES}, count(*) FILTER (NOT revenue) AS non_purchases,
       {CONVERSION}, 100 * avg({number("exit_rates")}) AS exit_rate_pct
FROM {listed("month_name", MONTHS)} LEFT JOIN shop_sessions USING (month_name)
GROUP BY month_name, ordinal"""

TRAFFIC_SOURCE_REPORT = f"""
SELECT traffic_type, count(*) AS sessions, 100 * count(*) / sum(count(*)) OVER () AS share_pct, {PURCHASES},
       {CONVERSION}, median({number("product_related_duration")}) AS median_product_duration,
       100 * avg(efficiency) AS efficient_pct
FROM {LABELLED} WHERE traffic_type IS NOT NULL GROUP BY traffic_type"""

VISITOR_SUMMARY = f"""
SELECT visitor_id, count(*) AS sessions, {PURCHASES}, {CONVERSION},
       coalesce(sum(product_related), 0)::BIGINT AS product_pages_seen,
       median({number("product_related_duration")}) AS median_product_duration,
       first(visitor_type ORDER BY session_id) AS first_visitor_type
FROM shop_sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id"""
