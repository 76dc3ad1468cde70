"""Parquet and CSV sinks for job output."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabinsight.runtime import make_unique_path, run_concurrently

# Readers detect complete output by its _SUCCESS marker, which some clusters disable by default.
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class OutputFolder:
    """A folder of named outputs. Writing to an existing name overwrites only that output."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> OutputFolder:
        """Return a unique folder on the cluster's shared storage, for callers that only need a job's result."""
        return cls(spark, make_unique_path(spark, purpose))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root.rstrip('/')}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        df.write.option(_SUCCESS_MARKER_CONF, True).parquet(
            self.path(name), mode="overwrite"
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write_table(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(build_and_write, name) for name in builders]
                ),
            )
        )

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 CSV files with a header, using options that let strings round-trip unchanged."""
        df.write.csv(
            self.path(name),
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
