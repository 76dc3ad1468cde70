"""Pack documents into balanced training windows using Karmarkar-Karp differencing.

A block of a few thousand documents has enough variation in length to fill its windows almost exactly, so each task
randomises the order of its own documents, tokenises them and packs them block by block. Packing needs no shuffle,
is unaffected by key skew, and bounds task memory by the block size and the longest document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.draws import SEED, random_bits
from tabinsight.llm.batches import to_binary_array, lengths_to_offsets, iter_text_chunks
from tabinsight.llm.differencing import Subset, partition_balanced
from tabinsight.llm.subwords import CHUNK_BYTES, SubwordEncoder, read_tokenizer
from tabinsight.runtime import repartition_small_input

WINDOW_TOKENS = 2048
END_ID = 1
MAX_PADDING = 0.01
# A block is packed as soon as it holds this many windows' worth of tokens.
BLOCK_WINDOWS = 1024

_ID_TYPE = np.dtype("<u4")
_WINDOW_BITS = 32
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Piece(NamedTuple):
    """A span of ``length`` consecutive tokens. ``document`` is the document's index within its block."""

    document: int
    start: int
    length: int


def pack_balanced(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = WINDOW_TOKENS,
    eos_token_id: int = END_ID,
    max_padding: float = MAX_PADDING,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Tokenise documents, append ``eos_token_id`` and pack them contiguously into windows of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset``, and ``ids`` as little-endian 32-bit integers. See ``plan_windows`` for how documents
    are split. Sequence ids are not consecutive, but are deterministic for a given input partitioning.

    Null or empty text yields only the EOS token, and long text spans as many windows as needed. Every row is packed,
    including duplicates and rows with a null id. Ties in length are broken in a seeded random order. Empty input
    returns no rows, and other columns are ignored.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "The capacity must be positive, and the share of padding between 0 and 1."
        )
    encoder = SubwordEncoder.per_worker(
        documents.sparkSession, read_tokenizer(tokenizer_path)
    )
    block_tokens = block_windows * capacity

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenBlock]:
        for rows, texts in iter_text_chunks(
            batches, min(CHUNK_BYTES, 3 * block_tokens)
        ):
            ids, offsets = encoder.get().encode(texts)
            yield _TokenBlock(
                rows["doc_id"],
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], eos_token_id).astype(_ID_TYPE),
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_window_id = 0
        for block in _iter_token_blocks(tokenise_batches(batches), block_tokens):
            windows = plan_windows(block.lengths.tolist(), capacity, max_padding)
            yield _to_record_batch(block, windows, next_window_id)
            next_window_id += len(windows)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    # Each task rounds up to a whole window, so coalesce small partitions to limit padding.
    input_bytes = documents.agg(
        F.count("*") + F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()[0]
    partitioned_df = repartition_small_input(texts).coalesce(
        max(input_bytes // block_tokens, 1)
    )
    # Sorting also ensures that a task retried after executor loss produces identical windows.
    randomised_df = partitioned_df.sortWithinPartitions(
        random_bits("packing", SEED, "doc_id", "text"), "doc_id"
    )
    partition_offset = F.shiftleft(F.spark_partition_id().cast("bigint"), _WINDOW_BITS)
    return randomised_df.mapInArrow(pack_partition, _PIECES_SCHEMA).withColumn(
        "sequence_id", partition_offset + F.col("sequence_id")
    )


def plan_windows(
    lengths: Sequence[int], capacity: int, max_padding: float = MAX_PADDING
) -> list[list[Piece]]:
    """Assign documents of the given lengths to windows and return the pieces in each window.

    Long documents fill whole windows first. Their remainders and all shorter documents are balanced across the
    minimum number of windows, and more windows are added while any exceeds the capacity. Overflow is split off only
    when adding another window would push the padding ratio above ``max_padding``.
    """
    full_windows, remainders = [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        full_windows += [
            [Piece(doc_index, start, capacity)]
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            remainders.append(Piece(doc_index, length - remainder, remainder))
    sizes = [piece.length for piece in remainders]
    num_windows = math.ceil(sum(sizes) / capacity)
    max_windows = (
        math.floor(sum(lengths) / (capacity * (1 - max_padding))) - len(full_windows)
        if max_padding < 1
        else len(remainders)
    )
    subsets = partition_balanced(sizes, num_windows)
    while (overflow := _overflow(subsets, capacity)) and num_windows < max_windows:
        num_windows = min(num_windows + math.ceil(overflow / capacity), max_windows)
        subsets = partition_balanced(sizes, num_windows)
    return full_windows + _split_overfull_windows(
        [[piece] for piece in remainders], subsets, capacity
    )


def _overflow(subsets: Iterable[Subset], capacity: int) -> int:
    return sum(total - capacity for total, _ in subsets if total > capacity)


def _split_overfull_windows(
    groups: list[list[Piece]], subsets: list[Subset], capacity: int
) -> list[list[Piece]]:
    """Split each overfull window once and rebalance the overflow across underfull windows until all pieces fit."""
    full_windows, num_windows = [], len(subsets)
    while True:
        windows = [
            [piece for index in indices for piece in groups[index]]
            for _, indices in subsets
        ]
        if not _overflow(subsets, capacity):
            return full_windows + windows
        groups = []
        for (total, _), window in zip(subsets, windows):
            if total < capacity:
                groups.append(window)
            else:
                packed, overflow = _split_at(window, capacity)
                full_windows.append(packed)
                groups += [[piece] for piece in overflow]
        subsets = partition_balanced(
            [sum(piece.length for piece in group) for group in groups],
            num_windows - len(full_windows),
        )


def _split_at(
    window: list[Piece], remaining_capacity: int
) -> tuple[list[Piece], list[Piece]]:
    """Return the pieces that fit and the overflow. The longest piece goes last, as it is least affected by a split."""
    packed, overflow = [], []
    for doc_index, start, length in sorted(window, key=lambda piece: piece.length):
        packed_length = min(length, remaining_capacity)
        remaining_capacity -= packed_length
        if packed_length:
            packed.append(Piece(doc_index, start, packed_length))
        if packed_length < length:
            overflow.append(
                Piece(doc_index, start + packed_length, length - packed_length)
            )
    return packed, overflow


class _TokenBlock(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    @classmethod
    def joined(cls, blocks: Sequence[_TokenBlock]) -> _TokenBlock:
        doc_ids, lengths, ids = zip(*blocks)
        return cls(
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths, dtype=np.int64),
            np.concatenate(ids),
        )


def _iter_token_blocks(
    chunks: Iterable[_TokenBlock], block_tokens: int
) -> Iterator[_TokenBlock]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(block.ids) for block in buffer) >= block_tokens:
            yield _TokenBlock.joined(buffer)
            buffer = []
    if buffer:
        yield _TokenBlock.joined(buffer)


def _to_record_batch(
    block: _TokenBlock, windows: list[list[Piece]], first_window_id: int
) -> pa.RecordBatch:
    doc_indices, starts, lengths = np.array(
        [piece for window in windows for piece in window]
    ).T.copy()
    piece_counts = np.array([len(window) for window in windows])
    offsets = lengths_to_offsets(lengths)
    source_offsets = lengths_to_offsets(block.lengths)[doc_indices] + starts
    ids = np.concatenate(
        [
            block.ids[start : start + size]
            for start, size in zip(source_offsets.tolist(), lengths.tolist())
        ]
    )
    return pa.record_batch(
        {
            "doc_id": block.doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": block.lengths[doc_indices],
            "sequence_id": np.repeat(
                first_window_id + np.arange(len(windows)), piece_counts
            ),
            "offset": offsets[:-1]
            - np.repeat(offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts),
            "ids": to_binary_array(ids, offsets),
        }
    )
