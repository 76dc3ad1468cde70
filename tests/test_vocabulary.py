"""Tests for sparse one-hot encoding from a vocabulary table."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from tabinsight.ml.vocabulary import Vocabulary
from tabinsight.sources.tables import create_literal_df, read_table
from tests.support.compare import assert_rows

SCHEMA = "rows int, value string, never string, position bigint"


def test_encoding_follows_column_sort_order_and_ignores_unseen_values(
    spark, any_lookups
):
    train_rows = [
        (1, "b", None, 10),
        (2, "B", None, 9),
        (3, "é", None, -1),
        (4, "", None, None),
        (5, "b", None, 9),
    ]
    vocabulary = Vocabulary.learn(
        create_literal_df(spark, train_rows, SCHEMA), ["value", "never", "position"]
    )
    entries = [
        ("value", "", 1),
        ("value", "B", 1),
        ("value", "b", 2),
        ("value", "é", 1),
    ]
    entries += [("position", "-1", 1), ("position", "9", 2), ("position", "10", 1)]
    assert_rows(vocabulary.table, [(*entry, i) for i, entry in enumerate(entries)])
    assert vocabulary.sizes == {"value": 4, "position": 3}

    cases = {
        (1, "b", "x", 10): [2, 6],
        (2, "b ", None, -1): [4],
        (3, "9", None, 11): [],
        (4, None, None, None): [],
    }
    encoded_df = vocabulary.encode(create_literal_df(spark, cases, SCHEMA))
    assert_rows(encoded_df, [(*row, positions) for row, positions in cases.items()])
    vectors = [
        row[0]
        for row in encoded_df.orderBy("rows")
        .select(vocabulary.sparse_vector())
        .collect()
    ]
    assert vectors == [
        SparseVector(7, positions, [1] * len(positions)) for positions in cases.values()
    ]


def test_vocabulary_above_broadcast_limit_works_with_linear_model(spark):
    visits_df = spark.range(180_000).select(
        "id", F.greatest(F.col("id") - 60_000, F.lit(0)).alias("cookie")
    )
    vocabulary = Vocabulary.learn(visits_df, ["cookie"])
    encoded_df = vocabulary.encode(visits_df)
    assert (
        vocabulary.width == 120_000
        and encoded_df.filter("positions = array(cookie)").count() == 180_000
    )

    subset_df = encoded_df.filter("cookie BETWEEN 1 AND 40").withColumn(
        "label", F.col("cookie") % 2
    )
    train_df = (
        subset_df.withColumn("features", vocabulary.sparse_vector())
        .repartition(1)
        .checkpoint()
    )
    assert (
        LogisticRegression(maxIter=3)
        .fit(train_df)
        .transform(train_df)
        .filter("label = prediction")
        .count()
        == 40
    )
