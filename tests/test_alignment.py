"""Tests for full outer alignment of salary sources with unmatched, null and skewed join keys."""

from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tabinsight.operators import quantiles
from tabinsight.plans.salary import queries
from tabinsight.plans.salary.benchmarks import PEER_GROUP_KEYS, compare_sources
from tabinsight.sources.tables import read_table
from tests.support.compare import assert_rows


def reference_comparison(stored_df, uploaded_df):
    groups = defaultdict(lambda: ([], []))
    for side, df in enumerate([stored_df, uploaded_df]):
        for record in df.collect():
            groups[tuple(record[name] for name in PEER_GROUP_KEYS)][side].append(
                record.salary_in_usd
            )
    for key, sides in groups.items():
        non_null = [[salary for salary in side if salary is not None] for side in sides]
        old, new = (
            float(median(salaries)) if salaries else None for salaries in non_null
        )
        found_in = "both" if all(sides) else "stored" if sides[0] else "uploaded"
        yield *key, found_in, *[len(side) or None for side in sides], old, new, (
            new - old if all(non_null) else None
        )


def test_aligns_stored_and_uploaded_benchmarks(spark, medium_dir, empty_dir):
    sources = read_table(
        spark, medium_dir, "salary_records"
    ), queries.salary_csv_ingest(spark, medium_dir)
    expected = list(reference_comparison(*sources))
    assert {row[4] for row in expected} == {"both", "stored", "uploaded"}
    assert_rows(queries.salary_source_alignment(spark, medium_dir), expected)
    assert_rows(queries.salary_source_alignment(spark, empty_dir), [])


def test_medians_are_exact_for_large_null_key_group(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(quantiles, "RANKED_VALUES", 100)
    stored_df = read_table(spark, odd_dir, "salary_records")
    null_key_df = spark.range(3_000).select(
        (F.col("id") * F.col("id")).alias("salary_in_usd")
    )
    uploaded_df = stored_df.filter("record_id % 2 = 0").unionByName(
        null_key_df, allowMissingColumns=True
    )
    assert_rows(
        compare_sources(stored_df, uploaded_df),
        reference_comparison(stored_df, uploaded_df),
    )
