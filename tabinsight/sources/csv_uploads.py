"""Parse uploaded CSV files into typed rows.

Spark's CSV source cannot read from a binary column or reject an entire file, so tasks split each
file into records in Python. Record validation and casting use Spark expressions.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.sources.schemas import Field
from tabinsight.sources.uploads import (
    UnusableFileError,
    find_header_positions,
    unpack_files,
)

_RECORD_SCHEMA = "record_no int, surplus_fields int, texts array<string>"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Python's CSV reader ends a record at a bare carriage return. Mask it with a surrogate, which cannot occur in UTF-8.
_BARE_RETURN = re.compile(r"\r(?!\n)")
_MASK = "\ud800"


def parse_csv_files(uploads: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each upload into one row per record, with a 1-based ``record_no`` and the typed ``fields``.

    A file is rejected if it is not UTF-8, has malformed quoting or is missing a header. A record is invalid if
    its field count differs from the header's or a value cannot be cast to its type. Empty fields become null.
    """
    parser = partial(_iter_declared_fields, headers=[field.header for field in fields])
    return cast_records(
        _validate_field_count(unpack_files(uploads, parser, _RECORD_SCHEMA)), fields
    )


def split_csv_files(uploads: DataFrame) -> DataFrame:
    """Split each upload into rows of raw ``texts`` without enforcing a schema. The header is record 0.

    Files with the same headers share a ``layout`` hash. Records are validated only by field count.
    """
    return _validate_field_count(
        unpack_files(uploads, _iter_all_fields, f"{_RECORD_SCHEMA}, layout binary")
    )


def field_count_error(field_count_diff: Column) -> Column:
    """Return the rejection reason given a record's field count minus the header's, or null if they match."""
    return F.when(field_count_diff < 0, "too few fields").when(
        field_count_diff > 0, "too many fields"
    )


def cast_records(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace ``texts`` with typed columns and set ``reason`` on records that fail a cast."""
    typed_columns, reasons = {}, [F.col("reason")]
    for index, field in enumerate(fields):
        raw_value = F.nullif(F.get("texts", index), F.lit(""))
        value = raw_value.try_cast(field.type)
        if field.type in ("int", "bigint"):
            value = F.when(raw_value.rlike(_INTEGER_PATTERN), value)
        typed_columns[field.name] = value
        if field.type != "string":
            reasons.append(
                F.when(
                    raw_value.isNotNull() & value.isNull(),
                    f"{field.header} is no {field.type}",
                )
            )
    return records.withColumns({**typed_columns, "reason": F.coalesce(*reasons)}).drop(
        "texts"
    )


def _validate_field_count(records: DataFrame) -> DataFrame:
    reason = F.coalesce("reason", field_count_error(F.col("surplus_fields")))
    return records.withColumn("reason", reason).drop("surplus_fields")


def _iter_declared_fields(content: bytes, headers: list[str]) -> Iterator[tuple]:
    records = _read_csv(content)
    header_row = next(records, [])
    positions = find_header_positions(list(enumerate(header_row)), headers)
    for record_no, record in enumerate(records, start=1):
        field_count_diff = len(record) - len(header_row)
        yield record_no, field_count_diff, (
            None if field_count_diff else [record[index] for index in positions]
        )


def _iter_all_fields(content: bytes) -> Iterator[tuple]:
    records = _read_csv(content)
    if not (header_row := next(records, [])):
        raise UnusableFileError("no header")
    header_hash = hashlib.blake2b(ascii(header_row).encode(), digest_size=16).digest()
    yield 0, 0, header_row, header_hash
    for record_no, record in enumerate(records, start=1):
        yield record_no, len(record) - len(header_row), record, header_hash


def _read_csv(content: bytes) -> Iterator[list[str]]:
    """Lazily decode ``content`` and yield the fields of each record, skipping empty lines."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    lines = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="\n")
    if has_bare_cr := content.count(b"\r") > content.count(b"\r\n"):
        lines = map(partial(_BARE_RETURN.sub, _MASK), lines)
    try:
        for record in filter(None, csv.reader(lines, strict=True)):
            yield (
                [value.replace(_MASK, "\r") for value in record]
                if has_bare_cr
                else record
            )
    except UnicodeDecodeError as error:
        raise UnusableFileError(f"not UTF-8: {error.reason}") from error
    except csv.Error as error:
        raise UnusableFileError(f"broken quoting: {error}") from error
