"""Word embeddings using reflective random indexing (Cohen, Schvaneveldt and Widdows 2010).

Each sentence is assigned a random vector, and each word vector is the sum over its sentences, so
co-occurring words get similar vectors. Averaging word vectors into sentence vectors and back also captures
similarity between words with similar contexts. This needs only joins and aggregations: unlike Word2Vec it
never holds the vocabulary on one machine, and unlike co-occurrence counting it generates no word pairs.

The input has one row per sentence and distinct word, in the columns ``sentence`` and ``word``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.draws import SEED, random_bits
from tabinsight.functions.numeric import literal_doubles
from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint

DIMENSIONS = 32

# Frequent words add a common component to all vectors. Keep a small fraction of it so that no vector becomes zero.
_MEAN_REMOVAL_FRACTION = 0.9
# Quantisation step. Sums of its multiples are exact, so they do not depend on row order.
_STEP = 2.0**-20


def learn_embeddings(
    occurrences_df: DataFrame, min_sentences: int, seed: int = SEED
) -> DataFrame:
    """Return a ``sentences`` count and unit-length ``embedding`` per ``word`` in at least ``min_sentences`` sentences."""
    hashed_df = occurrences_df.withColumn(
        "bits", random_bits("sentence", seed, "sentence")
    )
    indexed_df = hashed_df.groupBy("word").agg(
        F.count("*").alias("sentences"),
        _array_per_dimension("sum(getbit(bits, {i}) - 0.5D)").alias("vector"),
    )
    words_df = _normalise_vectors(
        indexed_df.filter(F.col("sentences") >= min_sentences)
    ).select("word", "embedding")

    matched_df = LookupTable(words_df, ["word"]).attach(occurrences_df)
    sentences_df = matched_df.groupBy("sentence").agg(
        F.collect_list("word").alias("words"), _mean_embedding().alias("embedding")
    )
    by_word = sentences_df.select(
        F.explode("words").alias("word"), "embedding"
    ).groupBy("word")
    words_df = checkpoint(
        _normalise_vectors(
            by_word.agg(
                F.count("*").alias("sentences"), _mean_embedding().alias("vector")
            )
        )
    )

    scaled_mean = literal_doubles(
        _MEAN_REMOVAL_FRACTION * (mean or 0.0)
        for mean in words_df.agg(_mean_embedding()).first()[0]
    )
    centred_df = words_df.withColumn("common", scaled_mean).withColumn(
        "vector", _array_per_dimension("embedding[{i}] - common[{i}]")
    )
    return _normalise_vectors(centred_df).select("word", "sentences", "embedding")


def embed_sentences(occurrences_df: DataFrame, embeddings_df: DataFrame) -> DataFrame:
    """Return the mean ``embedding`` of the in-vocabulary words per ``sentence``, omitting sentences that have none."""
    matched_df = LookupTable(
        embeddings_df.select("word", "embedding"), ["word"]
    ).attach(occurrences_df)
    return matched_df.groupBy("sentence").agg(_mean_embedding().alias("embedding"))


def _array_per_dimension(template: str) -> Column:
    """Build an array by expanding a SQL template for each dimension ``i``, since lambdas cannot contain aggregates."""
    return F.expr(
        "array({})".format(", ".join(template.format(i=i) for i in range(DIMENSIONS)))
    )


def _mean_embedding() -> Column:
    return _array_per_dimension("sum(embedding[{i}]) / count(*)")


def _normalise_vectors(words_df: DataFrame) -> DataFrame:
    """Replace ``vector`` with an L2-normalised ``embedding``."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.transform(
        "vector", lambda x: F.rint(x / F.col("length") / _STEP) * _STEP
    )
    with_norm_df = words_df.withColumn("length", F.greatest(norm, F.lit(_STEP)))
    return with_norm_df.withColumn("embedding", unit_vector).drop("vector", "length")
