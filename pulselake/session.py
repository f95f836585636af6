"""Spark session setup, shared scratch storage and common job utilities."""

from __future__ import annotations

import functools
import os
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # The default timestamp encoding (INT96) has no min/max statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs with many stages exceed the default cache of 100 generated classes and would recompile them on every run.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of every column expression costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, listing directories on the driver is faster than starting a job, and small writes should use all cores.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}

# A point takes about 10 bytes on disk but over 100 in a sort, so Spark's default 128 MB per task expands to gigabytes.
TASK_FILE_BYTES = 8 * 2**20
TASK_SHUFFLE_BYTES = 32 * 2**20
_SMALL_FILES_PER_TASK = 32

# Spark's fallback size estimate for plans without statistics is far above this threshold.
_UNKNOWN_BYTES = 2**50


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pulselake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        for name, value in LOCAL_SETTINGS.items():
            spark.conf.set(name, spark.conf.get(name, value))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pulselake-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. In local mode, it defaults to a
    temporary directory that lasts until the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _local_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that larger inputs produce more tasks rather than larger ones.

    ``rows`` is the main input scan, before any joins, and is used only to estimate the input file size.
    Session settings that already produce smaller tasks are preserved.
    """
    spark = rows.sparkSession
    input_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = (
        -(-input_bytes // TASK_FILE_BYTES) if input_bytes < _UNKNOWN_BYTES else 0
    )
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_FILE_BYTES,
        "spark.sql.files.openCostInBytes": TASK_FILE_BYTES // _SMALL_FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_SHUFFLE_BYTES,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for name, limit in limits.items():
            if parse_bytes(spark.conf.get(name)) > limit:
                stack.enter_context(setting(spark, name, limit))
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            stack.enter_context(
                setting(spark, "spark.sql.shuffle.partitions", num_partitions)
            )
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit. Lost partitions are recomputed."""
    # Let AQE coalesce the cached output; otherwise even a tiny DataFrame keeps the full shuffle partition count.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value so that it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
