"""Unigram baseline for evaluating language models, with exact counts for every word.

The vocabulary grows with the corpus, so only the most frequent words are broadcast, which lets most tokens be scored
map-side. The remaining rare words get their counts from a shuffle join, which therefore has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.llm.batches import (
    MEGABYTE,
    lengths_to_offsets,
    split_lowercase_words,
    iter_text_chunks,
    with_columns,
)
from tabinsight.llm.corpus import column_ddl, document_key
from tabinsight.runtime import repartition_small_input, stored

SMOOTHING = 0.1
FREQUENT_WORDS = 500_000

_FREQUENT_WORD_BYTES = 40
_CHUNK_BYTES = 12 * MEGABYTE


def unigram_scores(
    documents: DataFrame, is_training: Column, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and log10 probability ``base_score`` per distinct ``key``.

    A text's tokens are its words, with ASCII letters lowercased, plus one end-of-text token. Given ``N`` training
    tokens and a vocabulary of size ``V``, a token seen ``c`` times has probability ``(c + 0.1) / (N + 0.1 * (V + 1))``.
    Null texts are treated as empty.
    """
    texts = repartition_small_input(
        documents.select(
            document_key().alias("key"), is_training.alias("is_training"), "text"
        )
    )
    partial_counts = (
        texts.filter("is_training")
        .select("text")
        .mapInArrow(_count_words, "word string, seen bigint")
    )
    counts = stored(
        partial_counts.groupBy("word").agg(F.sum("seen").alias("seen")), "word-counts"
    )
    n_end_tokens = F.sum(F.when(F.col("word") == "", F.col("seen")))
    vocab_size, n_train_tokens, n_end_tokens = (
        value or 0
        for value in counts.agg(F.count("*"), F.sum("seen"), n_end_tokens).first()
    )

    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        _most_frequent_words(counts, frequent_words)
    )
    schema = f"{column_ddl(texts, 'key')}, n_words bigint, n_frequent bigint, weight double, rare array<string>"
    partial_scores = stored(
        texts.drop("is_training").mapInArrow(
            partial(_score_frequent_words, broadcast_counts), schema
        ),
        "rare-words",
    )
    rare_words = partial_scores.select("key", F.explode("rare").alias("word")).join(
        counts, "word"
    )
    rare_scores = rare_words.groupBy("key").agg(
        F.count("*").alias("n_rare"),
        F.sum(_log_weight(F.col("seen"))).alias("rare_weight"),
    )
    agg_exprs = [
        F.max(name).alias(name) for name in ("n_words", "n_frequent", "weight")
    ]
    scores = (
        partial_scores.groupBy("key")
        .agg(*agg_exprs, F.count("*").alias("copies"))
        .join(rare_scores, "key", "left")
        .fillna(0)
    )

    n_tokens = F.col("n_words") + 1
    n_known_words = F.expr("n_frequent + n_rare DIV copies")
    unknown_weight = (F.col("n_words") - n_known_words) * _log_weight(F.lit(0))
    weight = (
        F.col("weight")
        + F.col("rare_weight") / F.col("copies")
        + unknown_weight
        + _log_weight(F.lit(n_end_tokens))
    )
    return scores.select(
        "key",
        n_tokens.alias("n_tokens"),
        (n_known_words + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (
            weight
            - n_tokens * F.log10(F.lit(n_train_tokens + SMOOTHING * (vocab_size + 1)))
        ).alias("base_score"),
    )


def _log_weight(count: Column) -> Column:
    return F.log10(count + SMOOTHING)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each chunk, using the empty string as the end-of-text token."""
    for _, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        yield pa.record_batch(
            split_lowercase_words(texts).values.value_counts().flatten(),
            ["word", "seen"],
        )
        yield pa.record_batch({"word": [""], "seen": [len(texts)]})


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` of the most frequent short words.

    The cutoff comes from a histogram with a few hundred count buckets, which avoids sorting the vocabulary.
    """
    bucket = F.floor(8 * F.log2("seen"))
    short_words = counts.filter(F.octet_length("word") <= _FREQUENT_WORD_BYTES)
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = np.cumsum([n_words for _, n_words in histogram])
    return short_words.filter(
        bucket
        > next(
            (
                row[0]
                for row, total in zip(histogram, cumulative_counts)
                if total > limit
            ),
            -1,
        )
    ).toArrow()


def _score_frequent_words(
    frequent: Broadcast[pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = frequent.value["word"].combine_chunks()
    weights = np.append(np.log10(frequent.value["seen"].to_numpy() + SMOOTHING), 0.0)
    for rows, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        words = split_lowercase_words(texts)
        word_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
        row_indices = words.owners
        n_words = np.diff(words.bounds)
        n_rare = np.bincount(row_indices[word_ids < 0], minlength=len(texts))
        rare_words = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(n_rare), pa.int32()),
            words.values.filter(word_ids < 0),
        )
        weight = np.bincount(row_indices, weights[word_ids], len(texts)).astype(float)
        yield with_columns(
            rows,
            n_words=n_words,
            n_frequent=n_words - n_rare,
            weight=weight,
            rare=rare_words,
        )
