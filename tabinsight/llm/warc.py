"""Build, read and write web archive (WARC, ISO 28500) records as rows with ``headers`` and ``block`` columns."""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabinsight.llm.archive_parts import (
    RECORD_START,
    split_into_byte_ranges,
    parse_content_length,
    open_seekable_file,
)
from tabinsight.llm.batches import MEGABYTE
from tabinsight.llm.expressions import let
from tabinsight.llm.responses import GZIP_MAGIC, HEADERS_SCHEMA, read_headers
from tabinsight.sources.storage import Storage

RANGE_BYTES = 128 * MEGABYTE
# Spark cannot store a larger value in a row.
MAX_BLOCK_BYTES = 2**31 - MEGABYTE
RECORDS_PER_FILE = 10_000

_LINE_END = "\r\n"
_READ_SCHEMA = f"file string, part bigint, offset bigint, headers {HEADERS_SCHEMA}, block binary, problem string"
# Base32 alphabets used by Spark and RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def header(name: str, headers: Column | str = "headers") -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is missing."""
    return F.get(
        F.filter(headers, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def format_sha1_digest(hex_digest: Column) -> Column:
    """Format a hex SHA-1 digest for WARC as ``sha1:`` plus Base32. Every 10 hex digits map to 8 Base32 digits."""

    def hex_to_base32(digits: Column) -> Column:
        return F.concat(
            *[
                F.lpad(F.conv(F.substring(digits, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            ]
        )

    return F.concat(
        F.lit("sha1:"), F.translate(let(hex_digest, hex_to_base32), _DIGITS, _BASE32)
    )


def record_id(name: Column) -> Column:
    """Build a record id from a name-based UUID (version 5), so it is deterministic across reruns and task retries."""

    def format_uuid(digits: Column) -> Column:
        variant = F.translate(
            F.substring(digits, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        parts = [
            F.substring(digits, pos, length)
            for pos, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return F.format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return let(
        F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))),
        format_uuid,
    )


def record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a struct of ``headers`` and ``block``, dropping null fields and adding the block's digest and length."""

    def build_record(content: Column) -> Column:
        all_fields = {
            **fields,
            "WARC-Block-Digest": format_sha1_digest(F.sha1(content)),
            "Content-Length": F.length(content),
        }
        entries = [
            F.struct(F.lit(name), value.cast("string"))
            for name, value in all_fields.items()
        ]
        headers = F.filter(
            F.array(*entries).cast(HEADERS_SCHEMA),
            lambda field: F.isnotnull(field["value"]),
        )
        return F.struct(headers.alias("headers"), content.alias("block"))

    return let(block.cast("binary"), build_record)


def write_archives(
    records: DataFrame,
    path: str,
    compress: bool = True,
    per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write records as WARC files to a new directory. With ``compress``, each record is a separate gzip member."""
    _write_records(records, path, compress, per_file)
    _rename_archive_files(Storage(records.sparkSession, path), path, compress)


def write_archives_by_type(
    records: DataFrame,
    path: str,
    types: Sequence[str],
    per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write the records of each ``record_type`` in ``types`` to a new directory of that name, in a single pass.

    The archives are compressed. Each directory appears only once it is complete, and is created even without records.
    """
    storage = Storage(records.sparkSession, path)
    if existing := [
        record_type
        for record_type in types
        if storage.size_of(f"{path}/{record_type}") is not None
    ]:
        raise FileExistsError(f"{path} already holds {', '.join(existing)}.")
    with storage.drafts_beside(f"{path}/archives") as staging_dir:
        _write_records(
            records.where(F.col("record_type").isin(*types)),
            f"{staging_dir}/all",
            True,
            per_file,
            "record_type",
        )
        for record_type in types:
            partition_dir = f"{staging_dir}/all/record_type={record_type}"
            _rename_archive_files(storage, partition_dir, True)
            storage.create(f"{partition_dir}/_SUCCESS", b"")
            storage.rename(partition_dir, f"{path}/{record_type}")


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all plain or gzipped WARC files under ``path`` into rows with ``file``, ``headers`` and ``block``.

    Files are streamed in splits of about ``range_bytes`` per task. ``part`` is the split's byte offset in the stored
    file, and ``offset`` is the record's uncompressed offset within the split. Corrupt data produces a row with a
    ``problem`` and no block. Reading resumes at the next record, or at the next split after a decompression error.
    On file systems that only Hadoop can open, Spark loads whole files instead.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    sample_path, total_bytes = files.agg(F.min("path"), F.sum("length")).first()
    schema = to_arrow_schema(StructType.fromDDL(_READ_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_seekable_file(split["path"]) as file:
                for row in parse_archive(
                    file.get_stream(split["start"], split["end"] - split["start"])
                ):
                    yield {"file": split["path"], "part": split["start"], **row}

    def read_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in parse_archive(pa.BufferReader(content.as_buffer())):
                    yield {"file": file_path, "part": 0, **row}

    if sample_path and _opens_directly(sample_path):
        n_tasks = 2 * max(
            total_bytes // range_bytes, spark.sparkContext.defaultParallelism
        )
        sources, read_fn = (
            split_into_byte_ranges(
                files.select("path", "length"), range_bytes, n_tasks
            ),
            read_splits,
        )
    else:
        sources, read_fn = files.select("path", "content"), read_whole_files
    return sources.mapInArrow(
        lambda batches: _to_record_batches(read_fn(batches), schema), _READ_SCHEMA
    )


def parse_archive(source: BinaryIO) -> Iterator[dict]:
    """Yield the records and parse errors from one file or split."""
    reader = io.BufferedReader(source, MEGABYTE)
    stream = _PositionTrackingStream(
        gzip.open(reader) if reader.peek(2).startswith(GZIP_MAGIC) else reader
    )
    offset, is_resyncing = 0, False
    try:
        while line := stream.readline():
            if line.startswith(RECORD_START):
                row = _read_record(stream)
                is_resyncing = "problem" in row
                yield {"offset": offset, **row}
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"offset": offset, "problem": "bytes outside a record"}
            offset = stream.position
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"offset": offset, "problem": "broken compression"}


class _PositionTrackingStream:
    """A non-seekable stream wrapper that tracks the number of bytes read in ``position``."""

    def __init__(self, stream: BinaryIO):
        self._stream, self.position = stream, 0

    def readline(self) -> bytes:
        return self._passed(self._stream.readline())

    def read(self, size: int) -> bytes:
        return self._passed(self._stream.read(size))

    def _passed(self, content: bytes) -> bytes:
        self.position += len(content)
        return content


def _write_records(
    records: DataFrame, path: str, compress: bool, per_file: int, *partition_cols: str
) -> None:
    @F.arrow_udf("binary")
    def gzip_records(contents: pa.Array) -> pa.Array:
        # Drop the last byte, which the writer restores with its NUL separator. That byte is 0 unless the gzip member
        # is very large, in which case an empty member is appended first.
        members = (
            gzip.compress(content.as_py() + 2 * _LINE_END.encode(), 6, mtime=0)
            for content in contents
        )
        return pa.array(
            [
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
                for member in members
            ]
        )

    def format_header(field: Column) -> Column:
        return F.concat(
            field["name"],
            F.lit(": "),
            F.regexp_replace(field["value"], r"[\r\n]", " "),
            F.lit(_LINE_END),
        )

    header_text = F.concat(
        F.lit(f"WARC/1.1{_LINE_END}"),
        F.array_join(F.transform("headers", format_header), ""),
        F.lit(_LINE_END),
    )
    # The text writer passes bytes through unchanged, and its line separator serves as the record terminator.
    content = F.concat(header_text.cast("binary"), "block")
    content, separator = (
        (gzip_records(content), "\0") if compress else (content, 2 * _LINE_END)
    )
    writer = records.select(
        content.cast("string").alias("content"), *partition_cols
    ).write.partitionBy(*partition_cols)
    writer.option("maxRecordsPerFile", per_file).text(path, "none", separator)


def _rename_archive_files(storage: Storage, directory: str, compressed: bool) -> None:
    suffix = ".warc.gz" if compressed else ".warc"
    for name in storage.sizes_in(directory):
        if name.endswith(".txt"):
            storage.rename(
                f"{directory}/{name}",
                f"{directory}/{name.removesuffix('.txt')}{suffix}",
            )


def _opens_directly(path: str) -> bool:
    try:
        open_seekable_file(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("block", b"")) + 1024
        if buffered_bytes >= 4 * MEGABYTE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_record(stream: _PositionTrackingStream) -> dict:
    headers = read_headers(stream)
    if (length := parse_content_length(headers)) is None:
        return {"headers": headers, "problem": "no usable length"}
    if length > MAX_BLOCK_BYTES:
        end = stream.position + length
        while stream.read(min(end - stream.position, MEGABYTE)):
            continue
        return {
            "headers": headers,
            "problem": "too long for a row" if stream.position == end else "cut off",
        }
    block = stream.read(length)
    return {
        "headers": headers,
        **({"block": block} if len(block) == length else {"problem": "cut off"}),
    }
