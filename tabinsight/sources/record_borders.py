"""Parallel detection of record boundaries in a single large CSV file.

An opening quote must start a field, and its closing quote must directly precede a comma or line ending. A task that
starts mid-file cannot know whether it starts inside quotes, or whether a quote still open at its end is properly
closed later, so it numbers its records for all four cases. A small summary of each chunk of lines (a ``run``) is then
used to resolve the actual case chunk by chunk. Only records affected by a chunk boundary are shuffled.

A line whose quote is never properly closed becomes one malformed record, and parsing resumes on the next line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabinsight.functions.matrices import to_list_array
from tabinsight.operators.lookup import collect_bounded
from tabinsight.runtime import stored
from tabinsight.sources.tables import create_literal_df

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:{_QUOTED}"|[^",][^,]*+|)'
WELL_FORMED = rf"\A(?:{FIELD},)*+{FIELD}\r?\z"

RUN_BYTES = 32 * 2**20
# Maximum number of chunk summaries to collect and broadcast; enough for a file of over 20 TB.
MAX_RUNS = 2**20

# Quote state after a line: record complete, inside quotes, or malformed (text after a closing quote).
_CLOSED, _OPEN, _BROKEN = range(3)
# Fragment roles: an empty line, a complete record or a partial record.
_NOTHING, _WHOLE, _PART = range(3)
# All combinations of (chunk starts inside quotes, later lines would properly close an open quote).
_CASES = list(product([False, True], repeat=2))

_SCANNED = (
    "block bigint, run bigint, start bigint, bytes binary, numbers array<int>, roles array<tinyint>, "
    "summary struct<size: bigint, verdict: int, records: array<bigint>, ends_inside: array<boolean>>"
)


class _ChunkPosition(NamedTuple):
    """A chunk's resolved index into ``_CASES``, and the number of records and bytes that precede it."""

    block: int
    run: int
    case: int
    records_before: int
    bytes_before: int


def split_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group a file's lines into CSV records. Return all records and a cheaper DataFrame with only the first.

    Each record has a 0-based ``record_no``, a ``byte_offset`` excluding any byte-order mark, and a ``value`` without
    the line ending. Empty lines are skipped. The file is scanned once, so Spark's input splits do not affect the result.
    """
    line = F.col("value")
    schema = StructType.fromDDL(_SCANNED)
    arrow_schema = to_arrow_schema(schema)
    line_states = lines.select(
        F.col("_metadata.file_block_start").alias("block"),
        F.concat(line, F.lit("\n")).cast("binary").alias("bytes"),
        F.when(line.contains('"'), _quote_state_after(line))
        .otherwise(_CLOSED)
        .alias("from_outside"),
        F.when(line.contains('"'), _quote_state_after(F.concat(F.lit('"'), line)))
        .otherwise(_OPEN)
        .alias("from_inside"),
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, chunk in enumerate(_iter_chunks(batches)):
            yield from _scan_chunk(chunk, index, arrow_schema)

    scanned_df = stored(line_states.mapInArrow(scan_partition, schema), "csv-lines")
    summaries = scanned_df.where(F.isnotnull("summary.size")).select(
        "block", "run", "summary.*"
    )
    positions = list(
        _resolve_chunk_positions(
            sorted(collect_bounded(summaries, MAX_RUNS, "runs of lines"))
        )
    )
    head_positions = [
        position for position in positions if position.records_before <= 1
    ]
    head_df = scanned_df.where(
        F.col("block")
        <= max((position.block for position in head_positions), default=0)
    )
    return _assemble_records(scanned_df, positions), _assemble_records(
        head_df, head_positions
    ).where("record_no = 0")


def _quote_state_after(line: Column) -> Column:
    has_open_quote = line.rlike(rf"\A(?:{FIELD},)*+{_QUOTED}\z")
    return (
        F.when(line.rlike(WELL_FORMED), _CLOSED)
        .when(has_open_quote, _OPEN)
        .otherwise(_BROKEN)
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of about ``RUN_BYTES``, each holding consecutive lines from one file block."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        block_starts = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=-1))
        for start, stop in pairwise([*block_starts, len(batch)]):
            if buffer and (
                buffered_bytes >= RUN_BYTES
                or buffer[0]["block"][0] != batch["block"][start]
            ):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:stop])
            buffered_bytes += buffer[-1].nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _scan_chunk(
    run: pa.RecordBatch, number: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's fragments, then its summary row. Lines that share a record in all cases form one fragment."""
    lines = run["bytes"].cast(pa.binary())
    from_inside = run["from_inside"].to_numpy()
    is_continuation = np.array(
        [
            _continuation_mask(run["from_outside"].to_numpy(), from_inside, *case)
            for case in _CASES
        ]
    )
    is_non_empty = ~pc.is_in(lines, pa.array([b"\n", b"\r\n"])).to_numpy(
        zero_copy_only=False
    )
    record_counts = np.cumsum(
        is_non_empty & ~is_continuation[:, :-1], axis=1, dtype=np.int32
    )
    offsets = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy()))

    boundaries = np.concatenate(
        [[0], 1 + np.flatnonzero(~is_continuation[:, 1:-1].all(axis=0)), [len(run)]]
    )
    starts = boundaries[:-1]
    list_lengths = np.full(len(boundaries) - 1, len(_CASES))
    roles = np.select(
        [
            is_continuation[:, starts] | is_continuation[:, boundaries[1:]],
            is_non_empty[starts],
        ],
        [_PART, _WHOLE],
        _NOTHING,
    )
    chunk_key = {"block": run["block"][0].as_py(), "run": number}
    fragments = {
        **{column: np.full(len(starts), value) for column, value in chunk_key.items()},
        "start": offsets[starts],
        "bytes": pc.binary_join(pa.ListArray.from_arrays(boundaries, lines), b""),
        "numbers": to_list_array(record_counts[:, starts].T - 1, list_lengths),
        "roles": to_list_array(roles.T.astype(np.int8), list_lengths),
        "summary": pa.nulls(len(starts), schema.field("summary").type),
    }
    summary = {
        "size": offsets[-1],
        "verdict": next(iter(from_inside[from_inside != _OPEN]), _OPEN),
        "records": record_counts[:, -1].tolist(),
        "ends_inside": is_continuation[:, -1].tolist(),
    }
    yield pa.record_batch(fragments, schema=schema)
    yield pa.RecordBatch.from_pylist([{**chunk_key, "summary": summary}], schema)


def _continuation_mask(
    from_outside: np.ndarray, from_inside: np.ndarray, inside: bool, closes_later: bool
) -> np.ndarray:
    """Flag the lines that continue an earlier line's record, with an extra entry for the line after the chunk."""
    terminators = np.append(np.flatnonzero(from_inside != _OPEN), len(from_inside))
    closes_quote = np.append(from_inside == _CLOSED, closes_later)
    starts = np.flatnonzero(from_outside == _OPEN)
    ends = terminators[np.searchsorted(terminators, starts, "right")]
    last_end = terminators[0] if inside else -1
    is_continuation = np.arange(len(closes_quote)) <= last_end
    for start, end in zip(
        starts[closes_quote[ends]].tolist(), ends[closes_quote[ends]].tolist()
    ):
        if start > last_end:
            is_continuation[start + 1 : end + 1] = True
            last_end = end
    return is_continuation


def _resolve_chunk_positions(summaries: Sequence[Row]) -> Iterator[_ChunkPosition]:
    """Resolve each chunk's case and offsets: a backward pass finds closing quotes, a forward pass tracks open ones."""
    closes_later = [False]
    for summary in summaries[:0:-1]:
        closes_later.append(
            closes_later[-1] if summary.verdict == _OPEN else summary.verdict == _CLOSED
        )
    in_quotes = False
    records_before = 0
    bytes_before = 0
    for summary, quote_closes in zip(summaries, reversed(closes_later)):
        case = _CASES.index((in_quotes, quote_closes))
        yield _ChunkPosition(
            summary.block, summary.run, case, records_before, bytes_before
        )
        in_quotes = summary.ends_inside[case]
        records_before = records_before + summary.records[case]
        bytes_before = bytes_before + summary.size


def _assemble_records(
    scanned_df: DataFrame, positions: Sequence[_ChunkPosition]
) -> DataFrame:
    positions_df = create_literal_df(
        scanned_df.sparkSession,
        positions,
        ", ".join(f"`{name}` bigint" for name in _ChunkPosition._fields),
    )
    case = F.col("case").cast("int")
    fragments = scanned_df.join(F.broadcast(positions_df), ["block", "run"]).select(
        (F.col("records_before") + F.get("numbers", case)).alias("record_no"),
        (F.col("bytes_before") + F.col("start")).alias("byte_offset"),
        F.col("bytes").cast("string"),
        F.get("roles", case).alias("role"),
    )
    concatenated = F.array_join(
        F.sort_array(F.collect_list(F.struct("byte_offset", "bytes")))["bytes"], ""
    )
    reassembled_df = (
        fragments.where(F.col("role") == _PART)
        .groupBy("record_no")
        .agg(F.min("byte_offset"), concatenated)
    )
    records = (
        fragments.where(F.col("role") == _WHOLE).drop("role").union(reassembled_df)
    )
    value_length = F.octet_length("bytes") - F.when(
        F.col("bytes").endswith("\r\n"), 2
    ).otherwise(1)
    value = F.substring(F.col("bytes").cast("binary"), 1, value_length).cast("string")
    return records.select("record_no", "byte_offset", value.alias("value"))
