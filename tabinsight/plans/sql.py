"""Shared DuckDB SQL fragments that provide a simple, single-node implementation of each statistic."""

from __future__ import annotations

from collections.abc import Sequence

_KIND_BY_SQL_TYPE = {
    "bigint": "integer",
    "int": "integer",
    "double": "float",
    "string": "text",
    "timestamp_ntz": "timestamp",
}


def number(column: str) -> str:
    """Build a cast to double that maps NaN to null. Comparing with NaN would be pruned by Parquet statistics."""
    return f"CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END"


def unpivot(table: str, columns: Sequence[str], id_columns: str = "") -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``x``, retaining ``id_columns``."""
    id_sql = f", {id_columns}" if id_columns else ""
    selects = [
        f"SELECT '{column}' AS column_name, {number(column)} AS x{id_sql} FROM {table}"
        for column in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def listed(column: str, values: Sequence[str]) -> str:
    """Build an inline table of ``values`` with a 1-based ``ordinal``."""
    rows = ", ".join(
        f"('{value}', {ordinal})" for ordinal, value in enumerate(values, start=1)
    )
    return f"(VALUES {rows}) listed({column}, ordinal)"


def table_profile(table: str, schema: str) -> str:
    """Build a query for the data type and missing value count of each column in the schema string."""
    selects = []
    for ordinal, (name, sql_type) in enumerate(
        map(str.split, schema.split(",")), start=1
    ):
        non_missing = f"count({number(name) if sql_type == 'double' else name})"
        selects.append(
            f"SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{_KIND_BY_SQL_TYPE.get(sql_type, sql_type)}' AS kind, "
            f"count(*) AS total_rows, {non_missing} AS non_missing, count(*) - {non_missing} AS missing FROM {table}"
        )
    return "\nUNION ALL ".join(selects)


def describe(table: str, columns: Sequence[str]) -> str:
    """Build a query for the summary statistics of each column."""
    return f"""
SELECT column_name, count(x) AS n, coalesce(sum(x), 0) AS total, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM {listed("column_name", columns)} LEFT JOIN {unpivot(table, columns)} USING (column_name)
GROUP BY column_name"""


def correlations(table: str, columns: Sequence[str], join_key: str) -> str:
    """Build a query for the Pearson correlation of each ordered pair of columns."""
    return f"""
SELECT a.column_name AS col_a, b.column_name AS col_b, count(a.x + b.x) AS n, {number("corr(a.x, b.x)")} AS r
FROM (FROM {listed("column_name", columns)} LEFT JOIN {unpivot(table, columns, join_key)} USING (column_name)) a
JOIN (FROM {listed("column_name", columns)} LEFT JOIN {unpivot(table, columns, join_key)} USING (column_name)) b
  ON a.{join_key} IS NOT DISTINCT FROM b.{join_key}
GROUP BY ALL"""


def boxes(table: str, group_by: str) -> str:
    """Build a query for the box plot statistics of column ``x`` per group."""
    return f"""
SELECT {group_by}, count(*) AS n, q1, median, q3,
       least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_lo,
       greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_hi,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM {table} JOIN (
    SELECT {group_by}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM {table} GROUP BY ALL
) USING ({group_by})
GROUP BY {group_by}, q1, median, q3"""


def axis(column: str, window_spec: str = "") -> str:
    """Build window expressions for 30 equal-width bins: ``<column>_min``, ``<column>_max`` and ``<column>_bin``."""
    min_expr = f"min({column}) OVER ({window_spec})"
    max_expr = f"max({column}) OVER ({window_spec})"
    margin = f"CASE WHEN {min_expr} = {max_expr} THEN 0.5 ELSE 0 END"
    bin_index = f"floor(({column} - {column}_min) * 30 / ({column}_max - {column}_min))"
    bounds = (
        f"{min_expr} - {margin} AS {column}_min, {max_expr} + {margin} AS {column}_max"
    )
    return f"{bounds}, least(29, {bin_index})::INT AS {column}_bin"
