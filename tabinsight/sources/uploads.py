"""Ingestion helpers shared by all upload formats: distributed parsing and quarantine handling.

A parsed table has one row per record, with the upload's columns and a ``reason`` that is null for a
valid record. An unusable file has a single row, with a reason and no record number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint, repartition_small_input
from tabinsight.sources.sinks import OutputFolder

# Maximum number of records a task buffers, regardless of file size.
BATCH_ROWS = 20_000


class UnusableFileError(Exception):
    """Raised to reject an entire file. The message is stored as the quarantine reason."""


def find_header_positions(
    headers: Iterable[tuple[int, object]], required_headers: list[str]
) -> list[int]:
    """Return each required header's first position among ``(position, text)`` pairs. Raise if any are missing."""
    first_positions = {
        text: position for position, text in sorted(headers, reverse=True)
    }
    missing_headers = [
        header for header in required_headers if header not in first_positions
    ]
    if missing_headers:
        raise UnusableFileError(f"missing headers: {', '.join(missing_headers)}")
    return [first_positions[header] for header in required_headers]


def unpack_files(
    uploads: DataFrame,
    parse_file: Callable[[bytes], Iterable[tuple]],
    record_schema: str,
) -> DataFrame:
    """Expand ``file_bytes`` into records with ``parse_file``, in parallel across files, and checkpoint the result.

    Tasks emit records in bounded batches before the whole file has been validated. If parsing fails later, a tombstone
    row (``revokes``) invalidates the records already emitted, so ingestion is all-or-nothing per file.
    """
    row_schema = StructType.fromDDL(f"{record_schema}, reason string, revokes boolean")
    arrow_type = pa.struct(to_arrow_schema(row_schema))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("file_bytes")
            contents = (
                content.as_py() or b"" for content in batch.column("file_bytes")
            )
            for file_indices, rows in iter_record_batches(
                contents, parse_file, len(row_schema) - 2
            ):
                columns = (
                    metadata.take(file_indices).columns
                    + pa.array(rows, arrow_type).flatten()
                )
                yield pa.record_batch(
                    columns, names=metadata.schema.names + row_schema.names
                )

    output_schema = StructType(
        uploads.drop("file_bytes").schema.fields + row_schema.fields
    )
    parsed_df = checkpoint(
        repartition_small_input(uploads).mapInArrow(parse_partition, output_schema)
    )
    tombstones = parsed_df.where("revokes")
    if tombstones.count():
        failed_uploads = LookupTable(tombstones.select("upload_id"), ["upload_id"])
        parsed_df = tombstones.unionByName(failed_uploads.attach(parsed_df, "anti"))
    return parsed_df.drop("revokes")


def iter_record_batches(
    files: Iterable[bytes],
    parse_file: Callable[[bytes], Iterable[tuple]],
    num_fields: int,
) -> Iterator[tuple[list[int], list[tuple]]]:
    """Yield ``(file_indices, rows)`` batches. Each row has ``num_fields`` values, a reason and a tombstone flag."""
    file_indices, rows = [], []
    for index, content in enumerate(files):
        file_start, has_flushed = len(rows), False
        try:
            for values in parse_file(content):
                file_indices.append(index)
                rows.append((*values, None, False))
                if len(rows) >= BATCH_ROWS:
                    yield file_indices, rows
                    file_indices, rows, file_start, has_flushed = [], [], 0, True
        except UnusableFileError as error:
            file_indices[file_start:], rows[file_start:] = [index], [
                (*[None] * num_fields, str(error), has_flushed)
            ]
    if rows:
        yield file_indices, rows


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records that have no rejection reason."""
    return parsed_df.where(F.col("reason").isNull()).drop(
        "file_name", "uploaded_at", "reason"
    )


def get_quarantined_records(parsed_df: DataFrame, record_no_col: str) -> DataFrame:
    """Return the rejected files and records, each with its rejection reason."""
    rejected_df = parsed_df.where(F.col("reason").isNotNull())
    return rejected_df.select(
        "upload_id", "file_name", "uploaded_at", record_no_col, "reason"
    )


def write_parsed_records(
    parsed_df: DataFrame, record_no_col: str, output: OutputFolder, table_name: str
) -> DataFrame:
    """Write the typed table and the quarantine, and return the typed table."""
    builders = {
        table_name: lambda: get_valid_records(parsed_df),
        "quarantine": lambda: get_quarantined_records(parsed_df, record_no_col),
    }
    return output.write_tables(builders)[table_name]
