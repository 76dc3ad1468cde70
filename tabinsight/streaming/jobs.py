"""Incremental jobs that process all available input, update a stored result and then stop.

Each job checkpoints its offsets and state in the output folder. When rerun on the same folder, on a
schedule or after a crash, it resumes from the checkpoint without losing or duplicating rows. No job
sets a watermark, because rows can arrive weeks late and must still be included.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabinsight.functions.numeric import has_multiple_values
from tabinsight.ml.persistence import ModelBundle
from tabinsight.operators.profile import column_stats
from tabinsight.operators.reshape import reindex, drop_missing_keys
from tabinsight.plans.efficiency import labels
from tabinsight.plans.perfume.catalogue import get_latest_products
from tabinsight.plans.perfume.fetches import get_failed_fetches
from tabinsight.plans.purchase import models
from tabinsight.plans.sessions import conversion
from tabinsight.plans.sessions.columns import MEASURES
from tabinsight.runtime import overridden, run_concurrently
from tabinsight.sources.schemas import SESSION_FIELDS
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.uploads import get_quarantined_records
from tabinsight.sources.workbooks import parse_workbooks, sheet_schema
from tabinsight.streaming.upserts import UpsertTable, read_committed_batches

# Every micro-batch commits one state store per shuffle partition, so use few partitions for a few hundred rows.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": 2}
# Keep state that grows with the number of URLs or requests on disk in RocksDB, off the executor heap.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CATEGORY_COLUMNS = {
    labels.INEFFICIENT: "inefficient",
    labels.EFFICIENT_NO_PURCHASE: "efficient_no_purchase",
    labels.EFFICIENT_PURCHASE: "efficient_purchase",
}


def update_monthly_summary(sessions: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert totals into ``months`` and return the twelve-month summary. The state is one row per month."""
    monthly_totals = _upsert_aggregate(
        conversion.aggregate_monthly_totals(sessions),
        "month_name",
        output,
        "months",
        _SMALL_STATE_CONF,
    )
    return conversion.as_calendar(monthly_totals)


def update_daily_efficiency(sessions: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert category counts and conversion by session start date into ``days``. The state is one row per day."""
    labelled_sessions = labels.label_sessions(
        drop_missing_keys(sessions, ["started_at"])
    )
    daily_metrics = labelled_sessions.groupBy(
        F.col("started_at").cast("date").alias("session_date")
    ).agg(
        F.count("*").alias("sessions"),
        *[
            F.count_if(F.col("session_category") == code).alias(name)
            for code, name in _CATEGORY_COLUMNS.items()
        ],
        conversion.purchases(),
        conversion.conversion_pct(),
    )
    return _upsert_aggregate(
        daily_metrics, "session_date", output, "days", _SMALL_STATE_CONF
    )


def update_session_profile(sessions: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert summary statistics into ``profile``. The state is one row of running moments per measure."""
    stats = column_stats(sessions, MEASURES).drop("total")
    profile = _upsert_aggregate(
        stats, "column_name", output, "profile", _SMALL_STATE_CONF
    )
    return (
        reindex(profile, "column_name", MEASURES)
        .drop("ordinal")
        .fillna(0, ["n", "missing"])
    )


def update_catalogue(pages: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert products into ``catalogue`` and append to ``failed_fetches``. The state is one product per URL."""
    failures_writer = (
        get_failed_fetches(pages)
        .writeStream.format("parquet")
        .option("path", output.path("failed_fetches"))
    )
    stream_jobs = [
        partial(
            _upsert_aggregate,
            get_latest_products(pages),
            "url",
            output,
            "catalogue",
            _LARGE_STATE_CONF,
        ),
        partial(_run_available_now, failures_writer, output, "failed_fetches"),
    ]
    return run_concurrently(output.spark, stream_jobs)[0]


def score_arriving_visits(
    requests: DataFrame,
    output: OutputFolder,
    model_folder: str,
    name: str = models.LOGISTIC,
) -> DataFrame:
    """Score requests with a saved model and append one prediction per request to ``scored_visits``.

    The state is one prediction per request. A streaming ``dropDuplicates`` would send every retry of a
    request to the same task; partial aggregation deduplicates them before the shuffle.
    """
    predictions = models.score_requests(
        requests, ModelBundle.load(output.spark, model_folder, [name]), name
    )
    # In a stream, current_timestamp() is the micro-batch start time and stays the same when the batch is retried.
    timestamped = predictions.withColumn("seen", F.current_timestamp())
    deduplicated = timestamped.groupBy("request_id").agg(
        *[F.first(column).alias(column) for column in predictions.columns[1:]],
        has_multiple_values("seen").alias("answered_before"),
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_predictions = batch_df.filter(~F.col("answered_before")).drop(
            "answered_before"
        )
        output.write_table(f"scored_visits/batch={batch_id}", new_predictions)

    _run_available_now(
        deduplicated.writeStream.outputMode("update").foreachBatch(append_batch),
        output,
        "scored_visits",
        _LARGE_STATE_CONF,
    )
    return read_committed_batches(
        output.spark, output.path("scored_visits"), predictions.schema
    )


def update_workbook_sessions(uploads: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert the latest valid upload per file name into ``sessions`` and append rejects to ``quarantine``.

    Header rows are stored too, so that an upload with no data rows still replaces the previous version.
    """
    schema = StructType(
        [
            *uploads.drop("file_bytes").schema,
            *StructType.fromDDL(sheet_schema(SESSION_FIELDS)),
        ]
    )
    table = _workbook_table(output, schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        parallelism = output.spark.sparkContext.defaultParallelism
        batch_df = (
            batch_df.repartition(parallelism)
            if batch_df.rdd.getNumPartitions() < parallelism
            else batch_df
        )
        parsed = parse_workbooks(batch_df, SESSION_FIELDS, keep_header=True)
        table.upsert(parsed.filter(F.isnull("reason")).drop("reason"), batch_id)
        output.write_table(
            f"quarantine/batch={batch_id}", get_quarantined_records(parsed, "sheet_row")
        )

    _run_available_now(
        uploads.writeStream.foreachBatch(upsert_batch), output, "sessions"
    )
    return read_workbook_sessions(output, schema)


def read_workbook_sessions(
    output: OutputFolder, schema: StructType | None = None
) -> DataFrame:
    """Read the current sessions written by ``update_workbook_sessions``."""
    sessions = _workbook_table(output, schema).read().filter(F.col("sheet_row") > 1)
    return sessions.select(
        "file_name", "sheet_row", "upload_id", *[field.name for field in SESSION_FIELDS]
    )


def _workbook_table(output: OutputFolder, schema: StructType | None) -> UpsertTable:
    return UpsertTable(
        output.spark,
        output.path("sessions"),
        ["file_name"],
        ["uploaded_at", "upload_id"],
        schema,
    )


def _upsert_aggregate(
    aggregate: DataFrame, key: str, output: OutputFolder, name: str, state: Mapping
) -> DataFrame:
    """Upsert the groups that each micro-batch changes, and return the stored table."""
    table = UpsertTable(output.spark, output.path(name), [key], schema=aggregate.schema)
    _run_available_now(
        aggregate.writeStream.outputMode("update").foreachBatch(table.upsert),
        output,
        name,
        state,
    )
    return table.read()


def _run_available_now(
    writer: DataStreamWriter,
    output: OutputFolder,
    name: str,
    state: Mapping | None = None,
) -> None:
    """Process all available input. The query copies the config at startup, so it retains the ``state`` overrides."""
    with overridden(output.spark, state or {}):
        query = (
            writer.option("checkpointLocation", output.path(f"progress/{name}"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
