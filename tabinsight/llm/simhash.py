"""Near-duplicate detection with SimHash (Charikar 2002): similar texts get fingerprints that differ in few bits.

Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.llm.batches import (
    MEGABYTE,
    lengths_to_offsets,
    split_lowercase_words,
    segment_positions,
    iter_text_chunks,
    to_utf8_buffers,
    with_columns,
)
from tabinsight.llm.corpus import column_ddl, document_key, filter_by_keys
from tabinsight.llm.pivots import BITS, find_spanning_edges
from tabinsight.operators.components import connected_components
from tabinsight.operators.lookup import LookupTable, unique_column_name
from tabinsight.runtime import repartition_small_input, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the signed 64-bit ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. A text that is null or has no words gets fingerprint 0 and is linked
    like any other. Long texts are not truncated. Duplicate rows are preserved, and ``component_id`` is null only if
    every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    members = _with_component_roots(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "root"
    )
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    joined = LookupTable(groups.filter("size > 1"), ["root"]).attach(members, "left")
    return joined.selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(first, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text, and
    duplicate rows are reduced to a single copy.
    """
    members = _with_component_roots(documents, shingle_words, max_distance)
    sort_key = F.struct(F.isnull("key.doc_id"), "key")
    key_counts = members.groupBy("root", "key").count()
    canonical = F.min_by(F.struct("key", "count"), sort_key).alias("best")
    groups = LookupTable(
        key_counts.groupBy("root")
        .agg(canonical, F.sum("count").alias("size"))
        .filter("size > 1"),
        ["root"],
    )
    duplicates = groups.attach(members).filter("key != best.key OR best.count > 1")
    unique_docs = filter_by_keys(
        documents, document_key(), duplicates.select("key").distinct(), "anti"
    )
    repeated_keys = groups.table.filter("best.count > 1").select("best.key")
    if repeated_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name("_key", documents)
    deduplicated_docs = (
        filter_by_keys(documents, document_key(), repeated_keys, "semi")
        .withColumn(key_col, document_key())
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduplicated_docs.drop(key_col))


def compute_simhash(
    texts: pa.StringArray, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's fingerprint from the bits set in more than half of its shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = split_lowercase_words(texts)
    word_bytes, word_offsets = to_utf8_buffers(words.values)
    joined_words = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = np.repeat(words.bounds[:-1], shingle_counts) + segment_positions(
        shingle_counts
    )
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    shingles = map(
        joined_words.__getitem__,
        map(
            slice,
            word_starts[shingle_starts].tolist(),
            (word_starts[shingle_ends] - 1).tolist(),
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(shingle_starts),
    )

    has_shingles = shingle_counts > 0
    text_starts = lengths_to_offsets(shingle_counts[has_shingles])[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, text_starts)
        fingerprints[has_shingles] |= (2 * votes > shingle_counts[has_shingles]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _with_component_roots(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint`` and the ``root`` fingerprint of its connected component."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches, MEGABYTE):
            yield with_columns(batch, fingerprint=compute_simhash(texts, shingle_words))

    texts = repartition_small_input(
        documents.select(document_key().alias("key"), "text")
    )
    members = stored(
        texts.mapInArrow(
            add_fingerprints, f"{column_ddl(texts, 'key')}, fingerprint bigint"
        ),
        "fingerprints",
    )
    roots = connected_components(
        find_spanning_edges(members.select("fingerprint").distinct(), max_distance)
    )
    joined = LookupTable(
        roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    ).attach(members, "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))
