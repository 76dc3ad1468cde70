"""DuckDB reference SQL for the exact efficiency queries."""

from tabinsight.plans.sql import number

LABELLED = f"""(
SELECT *,
       {number("(administrative_duration + informational_duration + product_related_duration)")} AS total_duration,
       administrative_duration / nullif(total_duration, 0) AS prop_admin,
       informational_duration / nullif(total_duration, 0) AS prop_info,
       product_related_duration / nullif(total_duration, 0) AS prop_product,
       CASE WHEN prop_product > 0.5 THEN 1 ELSE 0 END AS efficiency,
       CASE WHEN efficiency = 1 AND revenue THEN 2 WHEN efficiency = 1 AND NOT revenue THEN 1 ELSE 0 END
           AS session_category
FROM shop_sessions)"""

SESSION_EFFICIENCY_LABELS = f"""
SELECT session_id, total_duration, prop_admin, prop_info, prop_product, efficiency, session_category FROM {LABELLED}"""

SESSION_CATEGORY_BY_VISITOR = f"""
SELECT session_category, label, count(session_id) AS sessions,
       100 * sessions / nullif((SELECT count(*) FROM shop_sessions), 0) AS share_pct,
       count(*) FILTER (visitor_type = 'Returning_Visitor') AS returning_visitor,
       count(*) FILTER (visitor_type = 'New_Visitor') AS new_visitor,
       count(*) FILTER (visitor_type = 'Other') AS other_visitor,
       sessions - returning_visitor - new_visitor - other_visitor AS unlisted_visitor
FROM (VALUES (0, 'Inefficient'), (1, 'Efficient & No Purchase'), (2, 'Efficient & Purchase')) c(session_category, label)
LEFT JOIN {LABELLED} USING (session_category)
GROUP BY session_category, label"""

EFFICIENCY_CONFUSION_MATRIX = f"""
SELECT actual, predicted, count(session_id) AS sessions
FROM (SELECT (range // 3)::INT AS actual, (range % 3)::INT AS predicted FROM range(9))
LEFT JOIN (
    SELECT session_id, session_category AS actual,
           CASE WHEN product_related > administrative + informational
                THEN CASE WHEN {number("page_values")} > 0 THEN 2 ELSE 1 END ELSE 0 END AS predicted
    FROM {LABELLED}
) USING (actual, predicted)
GROUP BY ALL"""

EFFICIENCY_CLASSIFICATION_REPORT = f"""
WITH cells AS ({EFFICIENCY_CONFUSION_MATRIX}),
totals AS (
    SELECT actual, sessions AS hits, sum(sessions) OVER (PARTITION BY actual)::BIGINT AS support,
           sum(sessions) OVER (PARTITION BY predicted) AS guessed
    FROM cells QUALIFY actual = predicted
),
classes AS (
    SELECT actual::VARCHAR AS entry, hits, support, coalesce(hits / nullif(guessed, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM totals WHERE support + guessed > 0
)
SELECT entry, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / sum(support), 0), coalesce(sum(support), 0)::BIGINT FROM classes
UNION ALL
SELECT 'macro avg', coalesce(avg(p), 0), coalesce(avg(r), 0), coalesce(avg(f1), 0), coalesce(sum(support), 0)::BIGINT
FROM classes
UNION ALL
SELECT 'weighted avg', coalesce(sum(p * support) / sum(support), 0), coalesce(sum(r * support) / sum(support), 0),
       coalesce(sum(f1 * support) / sum(support), 0), coalesce(sum(support), 0)::BIGINT
FROM classes"""
