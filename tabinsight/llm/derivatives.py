"""Build WARC derivatives: a metadata record and a plain-text conversion record for each response.

Derivatives are a fraction of the archive's size and are sufficient for most downstream steps. Each references its
source response in ``WARC-Refers-To``. Records are converted within their input partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from tabinsight.llm.batches import MEGABYTE, with_columns
from tabinsight.llm.responses import (
    PART_BYTES,
    RESPONSE_SCHEMA,
    read_response_parts,
    read_response,
)
from tabinsight.llm.warc import (
    header,
    format_sha1_digest,
    read_archives,
    record,
    record_id,
    write_archives_by_type,
)
from tabinsight.sources.sinks import OutputFolder

METADATA, CONVERSION = "metadata", "conversion"

_BATCH_CHARACTERS = 4 * MEGABYTE


def derive_records(records: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Derive records from rows of ``headers`` and ``block``, returning the same columns plus ``record_type``.

    Every response produces a metadata record whose JSON holds all source and HTTP headers in order, the digests, the
    title and the links. HTML and plain-text responses also produce a conversion record with the full text, even if
    empty, which the metadata record references. Both carry the source's declared digests, or computed ones if missing,
    and the JSON reports whether a declared SHA-1 block digest is valid. A payload that is truncated or cannot be
    decompressed produces no conversion record, and the error is reported in the JSON.

    A payload that decompresses to more than ``part_bytes`` is streamed, producing one pair of records per part with a
    ``Source-Part`` header such as ``2/5``. Concatenating the parts in order gives the response's full text and links.

    Other record types and rows with null headers or block are skipped. A response without an id is referenced by one
    derived from its content. Duplicate responses produce duplicate records with the same ids. Other columns are
    ignored, and empty input returns no rows.
    """
    responses = records.where(
        (F.lower(header("WARC-Type")) == "response") & F.isnotnull("block")
    )
    actual_digest = format_sha1_digest(F.sha1("block")).alias("actual")
    parsed_df = _explode_response_parts(
        responses.select("headers", actual_digest, "block"), part_bytes
    )
    sources_df = parsed_df.select(
        "*",
        F.coalesce(
            header("WARC-Record-ID"),
            record_id(F.concat(F.to_json("headers"), "actual")),
        ).alias("source_id"),
        header("WARC-Target-URI").alias("uri"),
        header("WARC-Date").alias("date"),
        F.coalesce(header("WARC-Block-Digest"), "actual").alias("block_digest"),
        F.coalesce(
            header("WARC-Payload-Digest"),
            format_sha1_digest(F.col("http.payload_sha1")),
        ).alias("payload_digest"),
    )
    with_text_id_df = sources_df.withColumn(
        "text_id", F.when(F.isnotnull("http.text"), _derived_record_id(CONVERSION))
    )
    metadata_headers = {
        "WARC-Concurrent-To": F.col("text_id"),
        "Content-Type": F.lit("application/json"),
    }
    metadata = _derived(
        METADATA, _derived_record_id(METADATA), metadata_headers, _metadata_json()
    )
    conversion_headers = {"Content-Type": F.lit("text/plain; charset=utf-8")}
    conversion = _derived(
        CONVERSION, F.col("text_id"), conversion_headers, F.col("http.text")
    )
    derived_records = F.array(metadata, F.when(F.isnotnull("text_id"), conversion))
    return with_text_id_df.select(
        F.inline_outer(F.array_compact(derived_records))
    ).select("record_type", "record.*")


def build_derivatives(
    spark: SparkSession, archive_path: str, output_path: str
) -> DataFrame:
    """Read a directory of archives and write derived archives to new ``metadata`` and ``conversion`` directories.

    Also writes and returns the ``rejects`` table, with the location and error of each corrupt record.
    """
    output_dir = output_path.rstrip("/")
    records = read_archives(spark, archive_path)
    write_archives_by_type(derive_records(records), output_dir, [METADATA, CONVERSION])
    return OutputFolder(spark, output_dir).write_table(
        "rejects", records.where(F.isnotnull("problem")).drop("block")
    )


def parse_response_column(block: Column | str) -> Column:
    """Parse a column of response blocks into structs using ``read_response``."""
    arrow_type = to_arrow_type(DataType.fromDDL(RESPONSE_SCHEMA))

    @F.arrow_udf(RESPONSE_SCHEMA)
    def parse(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [read_response(value.as_py() or b"") for value in blocks], arrow_type
        )

    return parse(block)


def _explode_response_parts(responses: DataFrame, part_bytes: int) -> DataFrame:
    """Explode each response into one row per part, replacing ``block`` with the parsed ``http`` struct."""
    spark_type = DataType.fromDDL(RESPONSE_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_indices, parts in _part_batches(batch["block"], part_bytes):
                yield with_columns(
                    batch.drop_columns("block").take(block_indices),
                    http=pa.array(parts, arrow_type),
                )

    return responses.mapInArrow(
        parse_batches,
        StructType([*responses.drop("block").schema, StructField("http", spark_type)]),
    )


def _part_batches(
    blocks: pa.Array, part_bytes: int
) -> Iterator[tuple[list[int], list[dict]]]:
    """Yield size-bounded batches of response parts, with the index of each part's source block."""
    block_indices, parts, batch_chars = [], [], 0
    for block_index, block in enumerate(blocks):
        for part in read_response_parts(block.as_py(), part_bytes):
            block_indices.append(block_index)
            parts.append(part)
            batch_chars += len(part.get("text", "")) + sum(
                len(link) + 1 for link in part.get("links", ())
            )
            if batch_chars >= _BATCH_CHARACTERS:
                yield block_indices, parts
                block_indices, parts, batch_chars = [], [], 0
    if parts:
        yield block_indices, parts


def _part_label() -> Column:
    return F.when(F.col("http.parts") > 1, F.concat_ws("/", "http.part", "http.parts"))


def _derived_record_id(record_type: str) -> Column:
    return record_id(
        F.concat_ws(" ", F.lit(record_type), _part_label(), F.lit("of"), "source_id")
    )


def _derived(
    record_type: str, derived_id: Column, fields: dict[str, Column], block: Column
) -> Column:
    lineage_headers = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": derived_id,
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Refers-To": F.col("source_id"),
        "Source-Part": _part_label(),
        "Source-Block-Digest": F.col("block_digest"),
        "Source-Payload-Digest": F.col("payload_digest"),
    }
    return F.struct(
        F.lit(record_type).alias("record_type"),
        record({**lineage_headers, **fields}, block).alias("record"),
    )


def _metadata_json() -> Column:
    declared_digest = F.upper("block_digest")
    digest_matches = F.when(
        declared_digest.rlike("^SHA1:[A-Z2-7]{32}$"),
        declared_digest == F.upper("actual"),
    )
    source = F.struct(
        "headers", "block_digest", digest_matches.alias("block_digest_verified")
    )
    payload = F.expr(
        "struct(payload_digest AS digest, http.payload_length AS length, http.problem)"
    )
    sections = {
        "source": source,
        "http": F.struct("http.status", "http.headers"),
        "payload": payload,
        "page": F.struct("http.title", "http.links"),
    }
    return F.to_json(
        F.struct(*[section.alias(name) for name, section in sections.items()])
    )
