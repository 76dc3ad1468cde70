"""DuckDB SQL equivalents of the purchase queries that have exact results."""

from tabinsight.plans.purchase.dataset import NUMERIC_FEATURES, SKEWED_FEATURES
from tabinsight.plans.sessions.columns import MEASURES
from tabinsight.plans.sql import listed, unpivot

_VALID_FEATURES_FILTER = " AND ".join(
    [f"NOT isnan({c}::DOUBLE)" for c in MEASURES]
    + [f"{c} > -1" for c in SKEWED_FEATURES]
)
_MEASURES = ", ".join(
    f"ln(1 + {c}) AS {c}" if c in SKEWED_FEATURES else f"{c}::DOUBLE AS {c}"
    for c in MEASURES
)

_ENCODED = f"""
WITH complete AS (FROM shop_sessions WHERE {_VALID_FEATURES_FILTER} AND weekend IS NOT NULL AND revenue IS NOT NULL),
categories AS (
    SELECT coalesce(list_sort(list_distinct(list(month_name))), []) AS months,
           coalesce(list_sort(list_distinct(list(visitor_type))), []) AS visitors
    FROM complete
),
encoded AS (
    SELECT session_id, revenue::INT AS label, {_MEASURES}, weekend::INT AS weekend,
           [(month_name IS NOT DISTINCT FROM m)::INT FOR m IN months] AS month_flags,
           [(visitor_type IS NOT DISTINCT FROM v)::INT FOR v IN visitors] AS visitor_flags
    FROM (SELECT *, (SELECT months FROM categories) AS months, (SELECT visitors FROM categories) AS visitors
          FROM complete)
),
entries AS (
    SELECT session_id, label, unnest(vector) AS x, generate_subscripts(vector, 1) AS place
    FROM (SELECT *, [{", ".join(NUMERIC_FEATURES)}] || month_flags || visitor_flags AS vector FROM encoded)
),
scaler AS (
    SELECT place, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
    FROM entries GROUP BY place
)"""

PURCHASE_FEATURES = f"{_ENCODED} FROM encoded"

PURCHASE_FEATURES_SCALED = f"""{_ENCODED}
SELECT session_id, label, list((x - mean) / scale ORDER BY place) AS features
FROM entries JOIN scaler USING (place) GROUP BY ALL"""

NEW_VISIT_ALIGNMENT = f"""{_ENCODED},
layout AS (
    SELECT {list(NUMERIC_FEATURES)} || ['month_name_' || m FOR m IN months] || ['visitor_type_' || v FOR v IN visitors]
    FROM categories
),
wanted AS (
    SELECT request_id, features, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT DISTINCT ON (request_id) *, (FROM layout) AS names FROM new_visits)
),
amounts AS (
    SELECT request_id, place, [entry.amount FOR entry IN features IF entry.feature = name] AS given,
           CASE WHEN len(given) > 0 THEN given[-1] ELSE 0 END AS amount, name IN {SKEWED_FEATURES} AS logged,
           CASE WHEN isfinite(amount) AND NOT logged THEN amount
                WHEN isfinite(amount) AND amount > -1 THEN ln(1 + amount) END AS x
    FROM wanted
)
SELECT request_id, count(x) = count(*) AS valid,
       CASE WHEN count(x) = count(*) THEN list((x - mean) / scale ORDER BY place) END AS features
FROM amounts JOIN scaler USING (place) GROUP BY request_id"""

SESSION_SPARSE_ONE_HOT = f"""{_ENCODED},
vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY part, text, number) - 1 AS place
    FROM (SELECT 1 AS part, month_name AS text, NULL AS number FROM complete
          UNION SELECT 2, visitor_type, NULL FROM complete UNION SELECT 3, NULL, visitor_id FROM complete)
    WHERE text IS NOT NULL OR number IS NOT NULL
)
SELECT session_id, (SELECT count(*) FROM vocabulary) AS width,
       [one FOR one IN [m.place, t.place, v.place] IF one IS NOT NULL] AS positions
FROM shop_sessions
LEFT JOIN (FROM vocabulary WHERE part = 1) m ON m.text = month_name
LEFT JOIN (FROM vocabulary WHERE part = 2) t ON t.text = visitor_type
LEFT JOIN vocabulary v ON v.number = visitor_id"""

SESSION_STRATIFIED_FOLDS = """
SELECT session_id, revenue, row_number() OVER class - 1 AS class_position, (ntile(3) OVER class - 1)::INT AS fold
FROM shop_sessions WHERE revenue IS NOT NULL WINDOW class AS (PARTITION BY revenue ORDER BY session_id)"""

PURCHASE_RULE_METRICS = f"""
SELECT column_name AS feature, count(*) FILTER (NOT revenue AND x <= 0) AS tn,
       count(*) FILTER (NOT revenue AND x > 0) AS fp, count(*) FILTER (revenue AND x <= 0) AS fn,
       count(*) FILTER (revenue AND x > 0) AS tp, coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM {listed("column_name", MEASURES)} LEFT JOIN {unpivot("shop_sessions", MEASURES, "revenue")} USING (column_name)
GROUP BY column_name"""

FEATURE_ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY x)
              + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS mid_rank
    FROM {unpivot("shop_sessions", MEASURES, "revenue")} WHERE x IS NOT NULL AND revenue IS NOT NULL
)
SELECT column_name AS feature, count(*) FILTER (revenue) AS positives, count(*) FILTER (NOT revenue) AS negatives,
       (sum(mid_rank) FILTER (revenue) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM {listed("column_name", MEASURES)} LEFT JOIN ranked USING (column_name) GROUP BY column_name"""

PURCHASE_ROC_CURVE = """
WITH steps AS (
    SELECT product_related_duration AS threshold, count(*) FILTER (revenue) AS up, count(*) FILTER (NOT revenue) AS out
    FROM shop_sessions WHERE NOT isnan(product_related_duration) AND revenue IS NOT NULL GROUP BY ALL
),
corners AS (
    (SELECT threshold, sum(up) OVER falling::BIGINT AS tp, sum(out) OVER falling::BIGINT AS fp
     FROM steps WINDOW falling AS (ORDER BY threshold DESC)
     QUALIFY row_number() OVER falling = 1 OR lead([up, out]) OVER falling IS DISTINCT FROM [up, out])
    UNION ALL SELECT NULL, 0, 0
)
SELECT row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no, threshold, tp, fp,
       tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM corners"""
