"""Read stored tables as streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tabinsight.runtime import make_unique_path
from tabinsight.sources.schemas import TABLE_SCHEMAS
from tabinsight.sources.tables import read_table, table_path


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill streaming state.

    A table with enough files is read in place. The file source cannot split a file across batches, so a
    table with too few is first repartitioned into more files in the shared directory.
    """
    source_df = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    num_files = len(source_df.inputFiles())
    if num_files < num_batches:
        num_files = num_batches * max(source_df.rdd.getNumPartitions(), 1)
        path = make_unique_path(spark, f"{table}-replay")
        source_df.repartition(num_files).write.parquet(path)
    return read_parquet_stream(spark, path, table, math.ceil(num_files / num_batches))
