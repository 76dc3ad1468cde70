"""Split large WARC files into byte ranges that tasks can stream independently.

Each split starts at a record or at its gzip member. A task finds the first candidate boundary in its byte range and
scans from there to the first boundary past the range. The candidate is accepted only if the scans of the preceding
ranges end exactly there, so an archive nested inside a record is not mistaken for top-level records.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabinsight.llm.batches import MEGABYTE
from tabinsight.llm.responses import GZIP_MAGIC, read_headers

RECORD_START = b"WARC/"

_STEP_BYTES = 16_384


def open_seekable_file(path: str) -> pa.NativeFile:
    """Open a file listed by Spark for random-access reads."""
    filesystem, fs_path = FileSystem.from_uri(
        quote(path, ":/@").replace("s3a://", "s3://", 1)
    )
    return filesystem.open_input_file(fs_path)


def parse_content_length(headers: list[tuple[str, str]]) -> int | None:
    """Return a record's Content-Length, or None if it is missing, malformed or implausibly large."""
    length = next(
        (value for name, value in headers if name.lower() == "content-length"), ""
    )
    return int(length) if length.isdecimal() and len(length) < 16 else None


def split_into_byte_ranges(
    files_df: DataFrame, range_bytes: int, num_partitions: int
) -> DataFrame:
    """Split ``(path, length)`` rows into ``(path, start, end)`` ranges that cover each file exactly once."""

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(open_seekable_file(row["path"]), MEGABYTE) as stream:
                start, scan_end = _RecordScanner(stream, row["length"]).across(
                    row["at"], row["at"] + range_bytes
                )
            yield pa.RecordBatch.from_pylist(
                [{**row, "start": start, "reached": scan_end}]
            )

    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges_df = (
        files_df.filter(F.col("length") > range_bytes)
        .withColumn("at", starts)
        .repartition(num_partitions, "path", "at")
    )
    scanned_df = ranges_df.mapInArrow(
        scan_ranges,
        "path string, length bigint, at bigint, start bigint, reached bigint",
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    confirmed_df = scanned_df.withColumn(
        "due", F.max("reached").over(preceding_window)
    ).filter("start = due")
    boundaries_df = files_df.withColumn("start", F.lit(0)).union(
        confirmed_df.select("path", "length", "start")
    )
    end = F.coalesce(
        F.lead("start").over(Window.partitionBy("path").orderBy("start")), "length"
    )
    return boundaries_df.select("path", "start", end.alias("end")).repartition(
        num_partitions, "path", "start"
    )


class _RecordScanner:
    """Scans a file for record boundaries without retaining the records."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._size = size
        self._packed = stream.read(2) == GZIP_MAGIC

    def across(self, start: int, end: int) -> tuple[int, int]:
        """Return the offsets of the first record in the range and the first after it, or (-1, -2) if it has none."""
        end = min(end, self._size)
        first_offset = offset = start and self._record_from(start, end)
        while offset < end:
            offset = self._record_from(self._end_of(offset), self._size)
        return (first_offset, offset) if first_offset < end else (-1, -2)

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

    def _record_from(self, start: int, end: int) -> int:
        marker, prefix_length = (
            (GZIP_MAGIC, 0) if self._packed else (b"\n" + RECORD_START, 1)
        )
        for offset in range(start, end, _STEP_BYTES):
            chunk = self._read(offset - prefix_length, _STEP_BYTES + len(marker) - 1)
            match_index = -1
            while (match_index := chunk.find(marker, match_index + 1)) >= 0:
                if not self._packed or self._unpacks_to_record(offset + match_index):
                    return offset + match_index
        return end

    def _unpacks_to_record(self, offset: int) -> bool:
        try:
            return (
                _gzip_decompressor().decompress(
                    self._read(offset, _STEP_BYTES), len(RECORD_START)
                )
                == RECORD_START
            )
        except zlib.error:
            return False

    def _end_of(self, offset: int) -> int:
        self._stream.seek(offset)
        if not self._packed:
            length = parse_content_length(read_headers(self._stream))
            return self._stream.tell() + (length or 0)
        decompressor = _gzip_decompressor()
        try:
            while not decompressor.eof and (
                compressed := self._stream.read(_STEP_BYTES)
            ):
                decompressor.decompress(compressed)
        except zlib.error:
            return offset + 1
        return self._stream.tell() - len(decompressor.unused_data)


def _gzip_decompressor() -> zlib._Decompress:
    return zlib.decompressobj(zlib.MAX_WBITS | 16)
