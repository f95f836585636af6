"""Streaming monitors for per-feed freshness and hourly data quality of the raw log."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulselake.functions.points import is_any_metric
from pulselake.functions.times import (
    HOUR,
    elapsed_micros,
    micros,
    slot,
    time_bucket_start,
)
from pulselake.metrics import DEFAULT_METRICS, OVERDUE_AFTER, SERIES_KEY
from pulselake.operators.frames import get_max_timestamp
from pulselake.periods import RunWindow
from pulselake.session import cached, setting
from pulselake.sources.folders import Folder
from pulselake.streaming.runner import for_each_batch
from pulselake.warehouse.layout import Warehouse
from pulselake.warehouse.table import TableSpec
from pulselake.warehouse.upserts import merge

# Monitors aggregate thousands of log rows into one, so this fraction of the session's shuffle partitions is enough.
_STATE_PARTITION_RATIO = 1 / 25

FEED_FRESHNESS = TableSpec(
    "feed_freshness",
    "subject_id BIGINT, data_type STRING, latest_start TIMESTAMP, last_extracted_at TIMESTAMP, "
    "last_heard TIMESTAMP, as_of DATE",
    "as_of",
)

LOAD_QUALITY = TableSpec(
    "load_quality",
    "hour_start TIMESTAMP, data_type STRING, row_count BIGINT, null_times BIGINT, "
    "negative_values BIGINT, reversed_spans BIGINT, late_rows BIGINT",
    "extracted_date",
    "hour_start",
    key=("hour_start", "data_type"),
)


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits shuffle partitions while starting a monitor.

    The number of state partitions is fixed on the first run, and every batch checkpoints all of them.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(
        int(shuffle_partitions * _STATE_PARTITION_RATIO),
        spark.sparkContext.defaultParallelism,
    )
    return setting(
        spark, "spark.sql.shuffle.partitions", min(shuffle_partitions, max_partitions)
    )


def watch_freshness(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track the latest start and extraction times per series for :func:`get_current_freshness`.

    The query is stateless. Each batch appends one row per series it contains, and replays do not change the maxima.
    When the latest extraction time reaches a new day, existing rows are compacted into that day's partition.
    """
    is_valid_point = is_any_metric(DEFAULT_METRICS) & (
        F.col("start_time") <= F.col("extracted_at")
    )
    series_timestamps = raw.select(
        *SERIES_KEY,
        F.when(is_valid_point, F.col("start_time")).alias("latest_start"),
        F.when(is_valid_point, F.col("extracted_at")).alias("last_extracted_at"),
        F.col("extracted_at").alias("last_heard"),
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(_get_latest_per_series(batch)) as updates:
            last_compaction_date = _get_last_compaction_date(warehouse)
            batch_date = get_max_timestamp(updates, "last_heard").date()
            if last_compaction_date and batch_date <= last_compaction_date:
                warehouse[FEED_FRESHNESS].append(
                    updates.withColumn("as_of", F.lit(last_compaction_date))
                )
            else:
                snapshot = _get_latest_per_series(
                    _read_since_last_compaction(warehouse).unionByName(updates)
                )
                warehouse[FEED_FRESHNESS].append(
                    snapshot.withColumn("as_of", F.lit(batch_date))
                )
                _folds(warehouse).mark(batch_date.isoformat())

    return for_each_batch(
        series_timestamps, warehouse, FEED_FRESHNESS.name, process_batch
    )


def get_current_freshness(
    warehouse: Warehouse, stale_after: timedelta = OVERDUE_AFTER
) -> DataFrame:
    """Return each series' latest point and whether it lags the log's latest extraction by more than ``stale_after``.

    Staleness is computed at read time, so an inactive feed becomes stale without further writes.
    """
    freshness = _read_since_last_compaction(warehouse)
    is_stale = (
        F.col("latest_start") < get_max_timestamp(freshness, "last_heard") - stale_after
    )
    series = _get_latest_per_series(freshness).filter(F.col("latest_start").isNotNull())
    return series.withColumn("is_stale", is_stale).drop("last_heard")


def _get_latest_per_series(df: DataFrame) -> DataFrame:
    return df.groupBy(*SERIES_KEY).agg(
        *(F.max(name).alias(name) for name in df.columns if name not in SERIES_KEY)
    )


def _folds(warehouse: Warehouse) -> Folder:
    """Return the directory of compaction markers, one per day partition known to contain every series seen so far."""
    return Folder(
        warehouse.spark, warehouse.progress_folder(f"{FEED_FRESHNESS.name}-folds")
    )


def _get_last_compaction_date(warehouse: Warehouse) -> date | None:
    return max(map(date.fromisoformat, _folds(warehouse).names()), default=None)


def _read_since_last_compaction(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse[FEED_FRESHNESS]
        .read(RunWindow.between(_get_last_compaction_date(warehouse), None))
        .drop("as_of")
    )


def count_load_quality(
    raw: DataFrame, warehouse: Warehouse, late_after: timedelta = OVERDUE_AFTER
) -> DataStreamWriter:
    """Count total, invalid and late rows per extraction hour and metric.

    Each batch upserts running totals rather than increments, so replays do not double-count.
    """
    totals = raw.groupBy(
        time_bucket_start(slot("extracted_at", HOUR), HOUR).alias("hour_start"),
        "data_type",
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("start_time").isNull() | F.col("end_time").isNull()).alias(
            "null_times"
        ),
        F.count_if(F.col("value") < 0).alias("negative_values"),
        F.count_if(F.col("end_time") < F.col("start_time")).alias("reversed_spans"),
        F.count_if(
            elapsed_micros("start_time", "extracted_at") > micros(late_after)
        ).alias("late_rows"),
    )

    def process_batch(updated_totals: DataFrame) -> None:
        merge(warehouse[LOAD_QUALITY], updated_totals, newer_by=["row_count"])

    return for_each_batch(
        totals, warehouse, LOAD_QUALITY.name, process_batch
    ).outputMode("update")
