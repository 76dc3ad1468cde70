"""Test sparse joins against standard joins, including with an undersized bitmap that causes hash collisions."""

import pytest
from pyspark.sql import functions as F

from tabinsight.llm import sieve
from tabinsight.operators.lookup import LookupTable
from tests.llm.support import with_colliding_columns


def skewed_join_inputs(spark):
    """Build join inputs where a third of the left rows share one key, some keys are null, and few others match."""
    df = spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 50 WHEN id % 7 > 0 THEN id END AS k", "id AS _slot"
    )
    lookup_df = spark.range(0, 3_001, 50).selectExpr(
        "nullif(id, 0) AS k", "-id AS _bits"
    )
    return with_colliding_columns(df), lookup_df


@pytest.mark.parametrize(
    ("how", "row_bits"), [("left", 20), ("anti", 20), ("semi", 1), ("left", 1)]
)
def test_sparse_join_matches_standard_join(
    spark, monkeypatch, without_broadcasts, how, row_bits
):
    monkeypatch.setattr(sieve, "_ROW_BITS", row_bits)
    df, lookup_df = skewed_join_inputs(spark)
    actual = sieve.attach_sparse(LookupTable(lookup_df, ["k"]), df, how, True)
    expected = df.join(lookup_df, "k", how)
    assert actual.dtypes == expected.dtypes
    assert sorted(actual.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_only_matching_rows_are_shuffle_candidates(spark):
    df, lookup_df = skewed_join_inputs(spark)
    candidates_df, unmatched_df = sieve.split_by_possible_match(
        df, lookup_df.dropna(), ["k"]
    )
    n_matched = df.filter(F.col("k") % 50 == 0).count()
    assert (candidates_df.count(), unmatched_df.count()) == (
        n_matched,
        3_000 - n_matched,
    )
    assert [
        split_df.count()
        for split_df in sieve.split_by_possible_match(df, lookup_df.limit(0), ["k"])
    ] == [0, 3_000]
