"""Merge-on-read upserts into plain Parquet, for use with ``foreachBatch``.

Rewriting the whole table for every micro-batch would be expensive, and a crash mid-write would lose
rows. Instead, each batch writes only its changes to its own folder, and reads select the latest
version of each key. A retried batch overwrites its own folder, so writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabinsight.sources.sinks import OutputFolder

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table in which the rows with a key's highest ``version`` supersede its other rows.

    The version defaults to the batch ID. Every ``compact_after`` batches, the table is compacted into a
    full snapshot to keep reads cheap; older folders are no longer read and can be expired.
    If ``schema`` is provided, the table can also be read before its first batch.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    version: Sequence[str] = (_BATCH_COLUMN,)
    schema: StructType | None = None
    compact_after: int = 50

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch, compacting the table when due."""
        batch_name = f"batch-{batch_id:012d}"
        output_df = changes.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        batch_type = "changes"
        previous_batches = _batches_since_last_snapshot(
            [
                folder
                for folder in _list_committed_batches(self.spark, self.path)
                if folder < batch_name
            ]
        )
        if len(previous_batches) >= self.compact_after:
            output_df = self._newest(
                output_df.unionByName(self._stored(previous_batches))
            )
            batch_type = "full"
        OutputFolder(self.spark, self.path).write_table(
            f"{batch_name}-{batch_type}", output_df
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        folders = _batches_since_last_snapshot(
            _list_committed_batches(self.spark, self.path)
        )
        return self._newest(self._stored(folders)).drop(_BATCH_COLUMN)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_versions = df.groupBy(*self.key).agg(
            F.max(F.struct(*self.version)).alias("version")
        )
        return df.join(
            latest_versions.select(*self.key, "version.*"),
            [*self.key, *self.version],
            "left_semi",
        )

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read
        if self.schema:
            reader = reader.schema(
                StructType(
                    [*self.schema.fields, StructField(_BATCH_COLUMN, LongType())]
                )
            )
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])


def read_committed_batches(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read all committed batch folders under ``path``. The result is empty before the first commit."""
    return spark.read.schema(schema).parquet(
        *[f"{path}/{folder}" for folder in _list_committed_batches(spark, path)]
    )


def _list_committed_batches(spark: SparkSession, path: str) -> list[str]:
    marker_glob = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch*/_SUCCESS")
    markers = (
        marker_glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
            marker_glob
        )
        or []
    )
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def _batches_since_last_snapshot(folders: list[str]) -> list[str]:
    return folders[
        max(
            (index for index, name in enumerate(folders) if name.endswith("-full")),
            default=0,
        ) :
    ]
