"""Entry points that run the streaming jobs end to end.

Each replays an exported table from ``data_dir`` into a scratch warehouse in several batches,
restarts the job from its checkpoint between batches, and returns the final output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pulselake.plans.queries import read_all_reports
from pulselake.sources.dataset import Dataset
from pulselake.streaming import insights, loads, monitors
from pulselake.streaming.replay import Job, deliveries, replay_raw, replay_responses
from pulselake.warehouse.layout import STAGING, Warehouse


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update raw, staging, checks and reports from incoming responses, and return the reports."""
    return read_all_reports(
        _run_on_responses(Dataset(spark, data_dir), loads.maintain_warehouse)
    )


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode responses as they land and append each exactly once, despite redelivery and restarts."""
    return _run_on_responses(Dataset(spark, data_dir), loads.receive_once)[
        loads.RECEIVED_POINTS
    ].read()


def stream_current_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw log stream into the staging table, keeping the latest version of each point."""
    return _run_on_raw_log(Dataset(spark, data_dir), loads.maintain_staging)[
        STAGING
    ].read()


def stream_step_goal_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each subject reached the daily step goal, updating the results as revisions arrive."""
    return _run_on_raw_log(Dataset(spark, data_dir), insights.track_step_goal)[
        insights.GOALS_REACHED
    ].read()


def stream_sleep_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize late, revised and out-of-order sleep segments into nights."""
    return _run_on_raw_log(Dataset(spark, data_dir), insights.track_nights)[
        insights.NIGHTS
    ].read()


def stream_heart_rate_by_sleep_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heart rate by sleep stage, allowing segments to arrive days before or after the samples."""
    warehouse = _run_on_raw_log(
        Dataset(spark, data_dir), insights.track_heart_rate_by_stage
    )
    return warehouse[insights.STAGE_HEART_RATE].read()


def stream_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which accounts have stale step, heart rate or sleep feeds."""
    return monitors.get_current_freshness(
        _run_on_raw_log(Dataset(spark, data_dir), monitors.watch_freshness)
    )


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late rows in the raw log stream per extraction hour and metric."""
    with monitors.limit_state_partitions(spark):
        return _run_on_raw_log(Dataset(spark, data_dir), monitors.count_load_quality)[
            monitors.LOAD_QUALITY
        ].read()


def _run_on_raw_log(dataset: Dataset, job: Job) -> Warehouse:
    return replay_raw(
        deliveries(dataset.raw_points()), Warehouse.scratch(dataset.spark), job
    )


def _run_on_responses(
    dataset: Dataset, job: Callable[..., DataStreamWriter]
) -> Warehouse:
    job_with_feeds = partial(job, feeds=dataset.feeds())
    return replay_responses(
        deliveries(dataset.feed_responses()),
        Warehouse.scratch(dataset.spark),
        job_with_feeds,
    )
