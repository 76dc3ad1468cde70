"""Best-fit packing of token sequences, planned from a length histogram (Krell et al. 2021).

The plan groups sequences with the same layout, so its size depends on the sequence length rather than the corpus
size. Each piece is then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    segment_positions,
    iter_text_chunks,
    with_columns,
)
from tabinsight.llm.subwords import CHUNK_BYTES, SubwordEncoder, read_tokenizer
from tabinsight.operators.lookup import collect_bounded, unique_column_name
from tabinsight.operators.ordering import sum_preceding
from tabinsight.runtime import get_shuffle_partitions, repartition_small_input, stored
from tabinsight.sources.tables import create_literal_df

SEQUENCE_LENGTH = 2048
END_ID = 0

_ID_TYPE = np.dtype("<u4")
_BUCKETS_PER_PARTITION = 16


class SlotRange(NamedTuple):
    """Slots for consecutively ranked pieces of one length, ``per_sequence`` in each of a range of sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenise_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, which holds little-endian 32-bit integers.
    Only a document's first piece can be shorter than ``capacity``. A null or empty text yields just ``end_id``.
    Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    encoder = SubwordEncoder.per_worker(
        documents.sparkSession, read_tokenizer(tokenizer_path)
    )

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches, CHUNK_BYTES):
            ids, offsets = encoder.get().encode(texts)
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(_ID_TYPE)
            token_counts = np.diff(offsets).astype(np.int64) + 1
            piece_counts = -(-token_counts // capacity)
            doc_index = np.repeat(np.arange(len(rows)), piece_counts)
            piece = segment_positions(piece_counts)
            end = (
                token_counts[doc_index]
                - (piece_counts[doc_index] - 1 - piece) * capacity
            )
            length = np.minimum(end, capacity)
            packed_ids = to_binary_array(terminated_ids, lengths_to_offsets(length))
            yield with_columns(
                rows.take(doc_index),
                piece=piece.astype(np.int32),
                start=end - length,
                length=length,
                ids=packed_ids,
            )

    texts_df = repartition_small_input(
        documents.select(F.col("doc_id").cast("bigint"), "text")
    )
    return texts_df.mapInArrow(
        tokenise_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned slots in an order
    determined by their ids. Empty input returns no rows, and a length outside 1 to ``capacity`` raises an error.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    histogram = dict(
        collect_bounded(pieces.groupBy("length").count(), capacity, "different lengths")
    )
    rank_col = unique_column_name("_rank", pieces)
    slots_col = unique_column_name("_slots", pieces)
    plan_df = create_literal_df(
        spark,
        plan_slots(histogram, capacity),
        ", ".join(f"{name} bigint" for name in SlotRange._fields),
    )
    slots = F.col(slots_col)
    slot_index = F.col(rank_col) - slots.first_rank
    assigned_df = _rank_within_length(pieces, histogram, rank_col).join(
        F.broadcast(plan_df.select(F.struct("*").alias(slots_col))),
        (F.col("length") == slots.length)
        & (slot_index >= 0)
        & (slot_index < slots.pieces),
    )
    position_columns = {
        "sequence_id": slots.first_sequence
        + F.call_function("div", slot_index, slots.per_sequence),
        "offset": slots.first_offset + slot_index % slots.per_sequence * slots.length,
    }
    return assigned_df.withColumns(position_columns).drop(rank_col, slots_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus ``doc_ids`` and ``lengths`` for attention masking."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    columns = [
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        ids.alias("ids"),
    ]
    return packed_df.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack and assemble pieces into sequences. Full pieces are already sequences, so they skip the assembly shuffle."""
    packed_df = pack(pieces, capacity)
    is_full = F.col("length") == capacity
    full_columns = [
        F.array("doc_id").alias("doc_ids"),
        F.array("length").alias("lengths"),
        "ids",
    ]
    return assemble_sequences(packed_df.filter(~is_full)).unionByName(
        packed_df.filter(is_full).select("sequence_id", *full_columns)
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on the histogram, giving the same packing as placing pieces individually.

    Each length opens or splits at most one block of sequences, so there are at most ``2 * capacity`` blocks,
    and a block holds fewer than ``sqrt(2 * capacity)`` distinct lengths. This bounds the size of the plan.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold 1 to {capacity} tokens.")
    blocks_by_free_space: list[list[range]] = [[] for _ in range(capacity + 1)]
    plan, n_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if blocks_by_free_space[space]
                ),
                capacity,
            )
            per_sequence = min(free_space // length, count - rank)
            n_needed = (count - rank) // per_sequence
            block = (
                blocks_by_free_space[free_space].pop()
                if free_space < capacity
                else range(n_sequences, n_sequences + n_needed)
            )
            used, unused = block[:n_needed], block[n_needed:]
            plan.append(
                SlotRange(
                    length,
                    rank,
                    len(used) * per_sequence,
                    used.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            blocks_by_free_space[free_space - per_sequence * length].append(used)
            if unused:
                blocks_by_free_space[free_space].append(unused)
            rank = rank + len(used) * per_sequence
            n_sequences = max(n_sequences, used.stop)
    return plan


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], rank_col: str
) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are salted into separately ranked buckets."""
    spark = pieces.sparkSession
    bucket_col = unique_column_name("_bucket", pieces)
    offset_col = unique_column_name("_before", pieces)
    rows_per_bucket = sum(histogram.values()) / (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    bucket_counts = [
        (length, math.ceil(count / rows_per_bucket))
        for length, count in histogram.items()
    ]
    salted_df = pieces.join(
        F.broadcast(
            create_literal_df(
                spark, bucket_counts, f"length bigint, {bucket_col} bigint"
            )
        ),
        "length",
    )
    salted_df = salted_df.withColumn(
        bucket_col, F.pmod(F.xxhash64("doc_id", "piece"), F.col(bucket_col))
    )
    # Small enough to broadcast: one row per length plus a fixed number per shuffle partition.
    sizes_df = salted_df.groupBy("length", bucket_col).count()
    offset = sum_preceding("count", Window.partitionBy("length").orderBy(bucket_col))
    joined_df = salted_df.join(
        F.broadcast(sizes_df.select("length", bucket_col, offset.alias(offset_col))),
        ["length", bucket_col],
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", bucket_col).orderBy("doc_id", "piece")
    )
    return joined_df.select(
        *[f"`{column}`" for column in pieces.columns],
        (F.col(offset_col) + local_rank - 1).alias(rank_col),
    )
