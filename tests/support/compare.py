"""Helpers for comparing results with expected rows or reference SQL, and for checking plan scalability."""

import csv
import math
import re
from pathlib import Path

import duckdb

_UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def collect_sorted_rows(df):
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def as_pandas(df, *sort_cols):
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pandas()


def read_csv_records(directory, expected_header):
    """Read a directory's CSV files with ``csv.reader``, check each header and return the sorted records."""
    records = []
    for path in Path(directory).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == expected_header
        records += map(tuple, rows)
    return sorted(records)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows(df, expected):
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the schema and rows match DuckDB's and the plan has no cross join or row-at-a-time Python UDF."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = connection.sql(sql)
        columns = list(zip(result.columns, map(str, result.types)))
        rows = result.fetchall()
    schema = [
        (name, re.sub(r"(.*)\[]", r"array<\1>", dtype.lower()))
        for name, dtype in columns
    ]
    assert df.dtypes == [
        (n, dtype.replace("varchar", "string").replace("integer", "int"))
        for n, dtype in schema
    ]
    assert_rows(df, rows)
    assert not _UNSCALABLE_OPERATORS.search(get_physical_plan(df))


def _sort_rows(rows):
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _is_close(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
