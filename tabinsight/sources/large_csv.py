"""Parallel reader for a single larger-than-memory CSV file whose fields may contain line breaks.

Spark's built-in reader processes a multiline file in one task. Input must be UTF-8, with LF or CRLF line endings and
quotes escaped by doubling. A quote in an unquoted field is literal, and an unclosed quote invalidates only its line.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.sources.csv_uploads import field_count_error, cast_records
from tabinsight.sources.record_borders import FIELD, WELL_FORMED, split_records
from tabinsight.sources.schemas import Field
from tabinsight.sources.uploads import UnusableFileError, find_header_positions


class CsvFile(NamedTuple):
    """A CSV file's headers and records (``record_no``, ``byte_offset``, ``texts`` and, if malformed, a ``reason``).

    The header is record 0. Empty lines are skipped.
    """

    titles: list[str]
    records: DataFrame


def open_csv(spark: SparkSession, path: str) -> CsvFile:
    """Parse a file into records of string fields. Raise ``UnusableFileError`` if it has no readable header."""
    lines = spark.read.text(path, lineSep="\n")
    if len(lines.inputFiles()) > 1:
        raise ValueError(f"Expected one file at {path}.")
    records, header_df = map(_parse_fields, split_records(lines))
    header_rows = header_df.filter(F.isnull("reason")).collect()
    if not header_rows:
        raise UnusableFileError("no readable header")
    headers = header_rows[0].texts
    reason = F.coalesce(
        "reason", field_count_error(F.array_size("texts") - len(headers))
    )
    return CsvFile(headers, records.withColumn("reason", reason))


def read_large_csv(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> DataFrame:
    """Read the data records with a 0-based ``row_no`` in file order, the typed ``fields`` and a ``reason``.

    Empty fields become null. Invalid records have a non-null reason, and a missing header raises an error.
    """
    headers, records = open_csv(spark, path)
    positions = find_header_positions(
        list(enumerate(headers)), [field.header for field in fields]
    )
    texts = F.array(*[F.get("texts", position) for position in positions]).alias(
        "texts"
    )
    data_df = records.filter("record_no > 0").select(
        (F.col("record_no") - 1).alias("row_no"), texts, "reason"
    )
    return cast_records(data_df, fields)


def _parse_fields(records: DataFrame) -> DataFrame:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    value = F.col("value")
    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(value, F.lit(",")), F.lit(rf"\G({FIELD}),"), 1),
        unquote,
    )
    texts = F.when(value.contains('"'), unquoted_fields).otherwise(F.split(value, ","))
    is_parseable = F.is_valid_utf8(value) & (
        ~value.contains('"') | value.rlike(WELL_FORMED)
    )
    return records.withColumns(
        {"texts": texts, "reason": F.when(~is_parseable, "broken quoting or encoding")}
    ).drop(value)
