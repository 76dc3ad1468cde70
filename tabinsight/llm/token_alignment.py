"""Align two tokenizers on a corpus to transfer logits, labels or embeddings between their vocabularies.

A link is a pair of tokens whose byte ranges overlap. A group is the span between two token boundaries shared by both
tokenizers. Texts and token ids are processed within their partitions. Only each task's partial counts of linked id
pairs are shuffled, and their number is bounded by the vocabulary sizes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabinsight.functions.matrices import to_list_array
from tabinsight.llm.anchored_windows import (
    BOTH_END,
    Alignments,
    WindowAligner,
    interleave_segments,
)
from tabinsight.llm.batches import (
    MEGABYTE,
    WorkerSingleton,
    to_binary_array,
    segment_positions,
    iter_text_chunks,
    to_utf8_buffers,
    with_columns,
)
from tabinsight.llm.corpus import column_ddl
from tabinsight.llm.spelled_tokenizers import tokenizer_builder
from tabinsight.llm.subwords import DEFAULT_TOKENIZER
from tabinsight.operators.lookup import LookupTable, unique_column_name
from tabinsight.runtime import repartition_small_input, stored

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
# Maximum number of pair counts (17 bytes each) to broadcast. Larger tables use a shuffle join.
BROADCAST_PAIRS = 4_000_000

_TEXT_BYTES = 3 * MEGABYTE
_LINKS_AT_ONCE = 1_000_000
_HELD_PAIRS = 2_000_000
_ID_BITS = 32
_ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, a_ids binary, b_ids binary, steps binary"
_SEPARATORS = ",|;"


def align_tokens(
    documents: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Return one row per document with its token ids from tokenizers A and B and their alignment.

    Each tokenizer is a byte-level ``.json`` file or a SentencePiece model; the defaults are loaded from
    ``TOKENIZER_DIR``. Both prepend a space to the text and treat special token strings as ordinary text. Each row has
    ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and ``a_ids`` and ``b_ids`` packed as
    little-endian 16-bit integers (32-bit if the vocabulary requires it). ``steps`` has one byte per link: 1 if the
    link's A token ends there, 2 if its B token does, and 3 if both do.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to round-trip it exactly.
    Long texts are not truncated. Duplicate rows get identical alignments, empty input returns no rows, and other
    columns are ignored.
    """
    build_a = tokenizer_builder(
        a_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    build_b = tokenizer_builder(
        b_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    )
    aligner = WorkerSingleton(
        documents.sparkSession, lambda: WindowAligner(build_a(), build_b())
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches, _TEXT_BYTES):
            a, b, steps = aligner.get().align(texts)
            n_groups = steps.sums(steps.values == BOTH_END)
            batch = with_columns(
                rows,
                n_a=a.lengths,
                n_b=b.lengths,
                n_groups=n_groups,
                n_links=steps.lengths,
            )
            yield with_columns(
                batch,
                a_ids=to_binary_array(*a),
                b_ids=to_binary_array(*b),
                steps=to_binary_array(*steps),
            )

    texts_df = repartition_small_input(
        documents.select("doc_id", F.try_validate_utf8("text").alias("text"))
    )
    return texts_df.mapInArrow(
        align_partition, f"{column_ddl(documents, 'doc_id')}, {_ALIGNED}"
    )


def token_groups(aligned: DataFrame) -> DataFrame:
    """Return one row per group with ``doc_id``, a zero-based ``group_no``, and its ``a_ids`` and ``b_ids`` arrays."""

    def explode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, alignments in _iter_alignment_chunks(batches):
            n_groups = alignments.steps.sums(alignments.steps.values == BOTH_END)
            a_ids, b_ids = (
                to_list_array(ids.values.astype(np.int32), np.diff(offsets))
                for ids, offsets in zip(
                    (alignments.a_ids, alignments.b_ids), alignments.group_bounds()
                )
            )
            parent_rows = rows.take(np.repeat(np.arange(len(rows)), n_groups))
            yield with_columns(
                parent_rows,
                group_no=segment_positions(n_groups),
                a_ids=a_ids,
                b_ids=b_ids,
            )

    schema = f"{column_ddl(aligned, 'doc_id')}, group_no bigint, a_ids array<int>, b_ids array<int>"
    return aligned.select("doc_id", *Alignments._fields).mapInArrow(
        explode_groups, schema
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """Count the ``links`` for each ``a_id`` and ``b_id``, and flag each B id's most frequent pairs as ``is_best``.

    The best pairs, including ties, map vocabulary B onto vocabulary A.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, alignments in _iter_alignment_chunks(batches):
            buffer.append(
                pa.table(
                    pc.value_counts(_pair_keys(alignments)).flatten(), ["pair", "links"]
                )
            )
            if sum(map(len, buffer)) > _HELD_PAIRS:
                yield from _sum_link_counts(buffer)
                buffer = []
        yield from _sum_link_counts(buffer)

    partial_counts = aligned.select(*Alignments._fields).mapInArrow(
        count_links, "pair bigint, links bigint"
    )
    counts = partial_counts.groupBy(*_unpack_pair_key(F.col("pair"))).agg(
        F.sum("links").alias("links")
    )
    # Each window partition has at most one row per id in vocabulary A.
    return counts.withColumn(
        "is_best", F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each row's ids and steps with a checksum and link frequency scores from any ``link_counts`` result.

    ``n_best`` is the number of links between best pairs, and ``count_sum`` is the sum of the counts of all links.
    Pairs missing from ``counts`` contribute zero. ``groups_sha256`` hashes the groups serialized as
    ``a1,a2|b1;a3|b2,b3``, and is empty for a row without tokens. Existing columns with these names are overwritten.
    """
    pair = F.shiftleft(F.col("a_id").cast("bigint"), _ID_BITS) + F.col("b_id")
    counts = stored(
        counts.select(pair.alias("pair"), "links", "is_best"), "link-counts"
    )
    score_fn = _score_map_side if counts.count() <= BROADCAST_PAIRS else _score_by_join
    return score_fn(aligned.drop("groups_sha256", "n_best", "count_sum"), counts)


class _GroupHasher:
    """Hashes each row's groups, serializing ids with a string lookup table that grows to fit the largest id seen."""

    def __init__(self):
        self._numerals = pa.array([], pa.string())

    def __call__(self, alignments: Alignments) -> pa.StringArray:
        codes = _encode_group_ids(alignments)
        if codes.max(initial=0) >= len(self._numerals):
            token_ids = range(codes.max(initial=0) // 2 + 1)
            self._numerals = pa.array(
                [f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS]
            )
        data, offsets = to_utf8_buffers(self._numerals.take(codes))
        spans = pairwise(
            offsets[alignments.a_ids.bounds + alignments.b_ids.bounds].tolist()
        )
        return pa.array(
            [
                hashlib.sha256(data[start : end - 1]).hexdigest() if end > start else ""
                for start, end in spans
            ]
        )


def _encode_group_ids(alignments: Alignments) -> np.ndarray:
    """Return the token ids in group order, each encoded with the index of its trailing separator."""
    a_offsets, b_offsets = alignments.group_bounds()
    a_codes, b_codes = (
        ids.values.astype(np.int32) * len(_SEPARATORS)
        for ids in (alignments.a_ids, alignments.b_ids)
    )
    a_codes[a_offsets[1:] - 1] += _SEPARATORS.index("|")
    b_codes[b_offsets[1:] - 1] += _SEPARATORS.index(";")
    return interleave_segments(a_codes, a_offsets, b_codes, b_offsets)


def _score_map_side(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    table = counts.toArrow().sort_by("pair")
    # Append a sentinel entry with zero links for pairs missing from the counts.
    sentinels = {"pair": np.iinfo(np.int64).max, "links": 0, "is_best": False}
    columns = [
        np.append(table[name].to_numpy(), sentinel)
        for name, sentinel in sentinels.items()
    ]
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(columns)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (pairs, links, is_best), hasher = broadcast_counts.value, _GroupHasher()
        for rows, alignments in _iter_alignment_chunks(batches):
            encoded = _pair_keys(alignments).dictionary_encode()
            distinct_pairs = encoded.dictionary.to_numpy()
            indices = np.searchsorted(pairs, distinct_pairs)
            indices = np.where(pairs[indices] == distinct_pairs, indices, -1).take(
                encoded.indices.to_numpy()
            )
            n_best, count_sum = (
                alignments.steps.sums(values.take(indices))
                for values in (is_best, links)
            )
            yield with_columns(
                rows,
                groups_sha256=hasher(alignments),
                n_best=n_best,
                count_sum=count_sum,
            )

    score_schema = StructType.fromDDL(
        "groups_sha256 string, n_best bigint, count_sum bigint"
    )
    return aligned.mapInArrow(
        score_partition,
        StructType([*aligned.drop(*Alignments._fields).schema, *score_schema]),
    )


def _score_by_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score rows by joining their distinct pairs to the counts, splitting hot keys to handle skew."""

    @F.arrow_udf("string")
    def hash_groups(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
        hasher = _GroupHasher()
        batch = pa.record_batch([a_ids, b_ids, steps], Alignments._fields)
        return pa.concat_arrays(
            [hasher(alignments) for _, alignments in _iter_alignment_chunks([batch])]
        )

    id_col = unique_column_name("_row", aligned)
    new_columns = {
        id_col: F.monotonically_increasing_id(),
        "groups_sha256": hash_groups(*Alignments._fields),
    }
    indexed = stored(aligned.withColumns(new_columns), "aligned")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, alignments in _iter_alignment_chunks(batches):
            links = pa.table(
                {
                    id_col: np.repeat(
                        rows[id_col].to_numpy(), alignments.steps.lengths
                    ),
                    "pair": _pair_keys(alignments),
                }
            )
            pair_counts = links.group_by([id_col, "pair"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from pair_counts.rename_columns(
                [id_col, "pair", "times"]
            ).to_batches()

    pairs = indexed.select(id_col, *Alignments._fields).mapInArrow(
        count_pairs, f"{id_col} bigint, pair bigint, times bigint"
    )
    n_best = F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best")
    count_sum = F.sum(F.col("times") * F.col("links")).alias("count_sum")
    scores = (
        LookupTable(counts, ["pair"])
        .attach(pairs)
        .groupBy(id_col)
        .agg(n_best, count_sum)
    )
    return (
        indexed.drop(*Alignments._fields)
        .join(scores, id_col, "left")
        .fillna(0, ["n_best", "count_sum"])
        .drop(id_col)
    )


def _iter_alignment_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Alignments]]:
    """Yield size-limited chunks of aligned rows as (remaining columns, alignments) tuples."""
    for rows, steps in iter_text_chunks(batches, _LINKS_AT_ONCE, "steps", pa.binary()):
        yield rows.drop_columns(["a_ids", "b_ids"]), Alignments.of(
            with_columns(rows, steps=steps)
        )


def _pair_keys(alignments: Alignments) -> pa.Int64Array:
    a_ids, b_ids = alignments.linked_ids()
    return pa.array(a_ids.astype(np.int64) << _ID_BITS | b_ids)


def _unpack_pair_key(pair: Column) -> tuple[Column, Column]:
    return F.shiftright(pair, _ID_BITS).cast("int").alias("a_id"), (
        pair % 2**_ID_BITS
    ).cast("int").alias("b_id")


def _sum_link_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    if not tables:
        return []
    totals = (
        pa.concat_tables(tables)
        .group_by("pair", use_threads=False)
        .aggregate([("links", "sum")])
    )
    return totals.rename_columns(["pair", "links"]).to_batches()
