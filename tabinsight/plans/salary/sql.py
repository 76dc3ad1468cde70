"""DuckDB SQL equivalents of the exact (non-approximate) salary queries."""

from tabinsight.plans.sql import axis, boxes, correlations, describe, table_profile
from tabinsight.sources.schemas import TABLE_SCHEMAS

SALARY_TABLE_PROFILE = table_profile("salary_records", TABLE_SCHEMAS["salary_records"])

SALARY_OUTLIER_FILTER = """
SELECT * EXCLUDE (q1, q3) FROM (
    SELECT *, (SELECT quantile_cont(salary::DOUBLE, 0.25) FROM salary_records) AS q1,
              (SELECT quantile_cont(salary::DOUBLE, 0.75) FROM salary_records) AS q3
    FROM salary_records
) WHERE salary IS NULL OR salary BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""

_PREPARED = f"""
WITH prepared AS (
    SELECT *, (dense_rank() OVER (ORDER BY experience_level) - 1)::INT AS experience_code,
           (dense_rank() OVER (ORDER BY expertise_level) - 1)::INT AS expertise_code,
           salary_in_usd::DOUBLE AS x, avg(x) OVER () AS mean, coalesce(nullif(stddev_pop(x) OVER (), 0), 1) AS scale,
           (x - mean) / scale AS salary_z, (x >= median(x) OVER ())::INT AS high_salary
    FROM ({SALARY_OUTLIER_FILTER})
    WHERE experience_level IS NOT NULL AND expertise_level IS NOT NULL AND salary_in_usd IS NOT NULL
)"""


def _standardise_sql(usd_expr: str) -> str:
    return f"({usd_expr} - (SELECT min(mean) FROM prepared)) / (SELECT min(scale) FROM prepared)"


def _least_squares_sql(training_query: str) -> str:
    """Build an OLS subquery per ``fit``, using Cramer's rule or the pseudo-inverse if the codes are collinear."""
    return f"""(
    SELECT fit, var_pop(experience_code) AS aa, var_pop(expertise_code) AS bb,
           covar_pop(experience_code, expertise_code) AS ab, covar_pop(experience_code, salary_z) AS ay,
           covar_pop(expertise_code, salary_z) AS b_y, aa * bb - ab * ab AS det,
           CASE WHEN det > 1e-11 THEN (ay * bb - b_y * ab) / det
                ELSE coalesce(ay / nullif(aa + bb, 0), 0) END AS experience_slope,
           CASE WHEN det > 1e-11 THEN (b_y * aa - ay * ab) / det
                ELSE coalesce(b_y / nullif(aa + bb, 0), 0) END AS expertise_slope,
           avg(salary_z) - experience_slope * avg(experience_code) - expertise_slope * avg(expertise_code) AS intercept
    FROM ({training_query}) GROUP BY fit)"""


_PREDICTED = (
    "intercept + experience_slope * experience_code + expertise_slope * expertise_code"
)
_FITTED = f"""(
    SELECT *, {_PREDICTED} AS predicted, salary_z - predicted AS residual
    FROM (SELECT *, 0 AS fit FROM prepared) JOIN {_least_squares_sql("SELECT *, 0 AS fit FROM prepared")} USING (fit))"""
_R2 = "1 - avg(residual ** 2) / nullif(var_pop(salary_z), 0) AS r2"
_CODE_COLUMNS = ["experience_code", "expertise_code"]

SALARY_PREPARE = f"""{_PREPARED}
SELECT record_id, experience_code, expertise_code, salary_in_usd, salary_z, high_salary FROM prepared"""

SALARY_LEVEL_CODES = f"""{_PREPARED}
SELECT column_name, level_name, code, count(*) AS records, min(record_id) AS first_record_id,
       (row_number() OVER (PARTITION BY column_name ORDER BY min(record_id)) - 1)::INT AS appearance_no
FROM (
    SELECT 'experience_level' AS column_name, experience_level AS level_name, experience_code AS code, record_id
    FROM prepared UNION ALL SELECT 'expertise_level', expertise_level, expertise_code, record_id FROM prepared
) GROUP BY column_name, level_name, code"""

SALARY_DESCRIBE = _PREPARED + describe(
    "prepared",
    ["salary", "salary_in_usd", "pay_year", *_CODE_COLUMNS, "salary_z", "high_salary"],
)

SALARY_CORRELATION_MATRIX = _PREPARED + correlations(
    "prepared", [*_CODE_COLUMNS, "salary_z", "salary", "pay_year"], "record_id"
)

SALARY_HISTOGRAM_AUTO = f"""{_PREPARED},
binned AS (
    SELECT x, count(*) OVER () AS n, max(x) OVER () - min(x) OVER () AS span,
           quantile_cont(x, 0.75) OVER () - quantile_cont(x, 0.25) OVER () AS iqr,
           CASE WHEN span = 0 THEN 1
                ELSE ceil(greatest(log2(n) + 1, least(span * n ** (1 / 3) / nullif(2 * iqr, 0), 2 * sqrt(n))))
           END::INT AS k,
           min(x) OVER () - CASE WHEN span = 0 THEN 0.5 ELSE 0 END AS low, coalesce(nullif(span, 0), 1) AS width,
           least(k - 1, floor((x - low) * k / width))::INT AS bin
    FROM prepared
)
SELECT bin, {_standardise_sql("low + bin * width / k")} AS z_lo, {_standardise_sql("low + (bin + 1) * width / k")} AS z_hi,
       count(x) AS records
FROM (SELECT *, unnest(range(k))::INT AS bin FROM (SELECT DISTINCT low, width, k FROM binned))
LEFT JOIN binned USING (low, width, k, bin) GROUP BY low, width, k, bin"""

_BOX_STATS = ", ".join(
    f"{_standardise_sql(stat)} AS {stat}"
    for stat in ("q1", "median", "q3", "whisker_lo", "whisker_hi")
)

SALARY_BOX_BY_EXPERIENCE = f"""{_PREPARED}
SELECT * REPLACE ({_BOX_STATS}) FROM ({boxes("prepared", "experience_code, experience_level")})"""

SALARY_SCATTER_BY_EXPERTISE = f"""{_PREPARED}
SELECT code_bin AS expertise_bin, x_bin AS pay_bin, code_min + code_bin * (code_max - code_min) / 30 AS expertise_lo,
       (x_min + x_bin * (x_max - x_min) / 30 - mean) / scale AS z_lo, count(*) AS records
FROM (SELECT *, expertise_code::DOUBLE AS code, {axis("code")}, {axis("x")} FROM prepared) GROUP BY ALL"""

SALARY_LEVEL_TRENDS = f"""{_PREPARED}
SELECT pay_year, experience_level, expertise_level, count(*) AS records, avg(x) AS mean_usd,
       quantile_cont(x, 0.25) AS q1_usd, quantile_cont(x, 0.5) AS median_usd, quantile_cont(x, 0.75) AS q3_usd,
       100 * avg(high_salary) AS high_salary_pct
FROM prepared WHERE pay_year IS NOT NULL GROUP BY ALL"""

SALARY_LINEAR_REGRESSION = f"""{_PREPARED}
SELECT count(*) AS n, min(intercept) AS intercept, min(experience_slope) AS experience_slope,
       min(expertise_slope) AS expertise_slope, avg(residual ** 2) AS mse, avg(abs(residual)) AS mae, {_R2}
FROM {_FITTED}"""

SALARY_RESIDUALS_RANKED = f"""{_PREPARED}
SELECT record_id, row_number() OVER (ORDER BY salary_in_usd, record_id) - 1 AS row_no, salary_z AS actual,
       predicted, residual
FROM {_FITTED}"""

_HELD_OUT = f"""{_PREPARED},
folded AS (SELECT *, ntile(5) OVER (ORDER BY record_id) - 1 AS fold FROM prepared QUALIFY count(*) OVER () >= 5),
held_out AS (
    SELECT *, {_PREDICTED} AS predicted, salary_z - predicted AS residual
    FROM folded JOIN {_least_squares_sql("SELECT *, (fold + unnest([1, 2, 3, 4])) % 5 AS fit FROM folded")} ON fit = fold
)"""

SALARY_ACTUAL_VS_PREDICTED = f"""{_HELD_OUT}
SELECT x_bin AS actual_bin, y_bin AS predicted_bin,
       (x_min + x_bin * (x_max - x_min) / 30 - mean) / scale AS actual_lo,
       (x_min + (x_bin + 1) * (x_max - x_min) / 30 - mean) / scale AS actual_hi,
       y_min + y_bin * (y_max - y_min) / 30 AS predicted_lo,
       y_min + (y_bin + 1) * (y_max - y_min) / 30 AS predicted_hi, count(*) AS records
FROM (SELECT *, round(predicted * 2 ** 36) / 2 ** 36 AS y, {axis("x")}, {axis("y")} FROM held_out) GROUP BY ALL"""

SALARY_CROSS_VALIDATION = f"""{_HELD_OUT},
scores AS (
    SELECT fold::VARCHAR AS fold, count(*) AS records, {_R2}, avg(abs(residual)) AS mae, avg(residual ** 2) AS mse
    FROM held_out GROUP BY fold
)
FROM scores
UNION ALL SELECT 'mean', sum(records)::BIGINT, avg(r2), avg(mae), avg(mse) FROM scores HAVING count(*) > 0"""
