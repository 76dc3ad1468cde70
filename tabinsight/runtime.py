"""Runtime utilities for shared storage, checkpointing and concurrent Spark actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tabinsight.sources.storage import Storage

T = TypeVar("T")

_SPLIT_BYTES = 128 * 2**20
_FOLDER_LOCK = threading.Lock()
_SETTINGS_LOCK = threading.Lock()
_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder, which goes when the program ends. On a
    cluster such a folder would differ from machine to machine, so there the setting is required.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="tabinsight-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch directory, falling back to the shared directory."""
    return f"{_SCRATCH_DIR.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``make_unique_path`` directories and ``stored`` tables on exit, even after an error.

    Write results elsewhere before exiting, as DataFrames backed by those tables become invalid. The scope
    includes actions started through ``run_concurrently``, but not work done by other threads.
    """
    shared_dir = get_shared_dir(spark)
    with Storage(spark, shared_dir).temporary_folder(
        shared_dir, "scratch"
    ) as scratch_dir:
        token = _SCRATCH_DIR.set(scratch_dir)
        try:
            yield
        finally:
            _SCRATCH_DIR.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` as compressed Parquet. Suits wide rows: unlike ``checkpoint``, later reads can be pruned."""
    path = make_unique_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Larger inputs are already parallel and are never shuffled. The check reads only file sizes.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < cores:
        return df
    sizes = (
        spark.read.load([unquote(file) for file in files], "binaryFile")
        .select("length")
        .collect()
    )
    return (
        df.repartition(cores)
        if sum(row.length for row in sizes) < cores * _SPLIT_BYTES
        else df
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. Other threads see them, so keep the block short and run no actions."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
