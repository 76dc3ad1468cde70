"""Readers for stored tables, plain files and small literal tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabinsight.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no file is opened before the first action."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_uploads(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files under ``path`` as uploads, one row per file, keyed by a hash of the file path."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        F.xxhash64("path").alias("upload_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values.

    Converting through Arrow embeds the data in the query plan, with a known size and no Python task to run.
    """
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert Python rows to an Arrow table with the given Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
