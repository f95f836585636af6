"""Predefined queries that run the table operations, each on a scratch warehouse built from ``data_dir``."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.metrics import POINT_KEY, SERIES_KEY
from pulselake.operators.frames import split_by_extraction, union_by_name
from pulselake.operators.staging import staged_points
from pulselake.periods import ALL_TIME, Moment, RunWindow
from pulselake.plans.refresh import bootstrap, refresh_report
from pulselake.plans.runs import Run
from pulselake.session import run_concurrently
from pulselake.sources.dataset import Dataset
from pulselake.sources.responses import (
    filter_accepted,
    decode_responses,
    in_requested_range,
)
from pulselake.streaming.replay import deliveries
from pulselake.warehouse.compaction import compact_raw
from pulselake.warehouse.erasure import erase_accounts
from pulselake.warehouse.layout import INPUT_TABLES, RAW, STAGING, WEEKLY, Warehouse
from pulselake.warehouse.table import Table
from pulselake.warehouse.upserts import delete_insert, merge
from pulselake.warehouse.user_reports import UserReport, maintain_report
from pulselake.warehouse.views import create_current_points_view, run_windowed_sql

AUDITED_STAGING = replace(STAGING, columns=f"{STAGING.columns}, merge_action STRING")

RELOAD_WINDOW = RunWindow.between("2026-03-17 06:30", "2026-03-21 18:00")
DELETE_WINDOW = RunWindow.between("2026-03-08", "2026-03-09 12:00")
MIDWEEK_WINDOW = RunWindow.between("2026-03-18", "2026-03-24")
REPORT_WINDOW = RunWindow.between("2026-03-01", "2026-03-29")
LATE_MARCH_WINDOW = RunWindow.between("2026-03-22", "2026-04-01")

HOURLY_ACTIVITY_SQL = """
    SELECT timestamp_seconds(3600 * floor(unix_seconds(start_time) / 3600)) AS hour_start,
           data_type,
           count(*) AS points,
           count(DISTINCT subject_id) AS subjects,
           avg(value) AS mean_value
    FROM staging
    WHERE start_time >= :start_datetime AND start_time < :end_datetime
    GROUP BY ALL
"""

ACTIVE_HOURS_SQL = """
    SELECT subject_id,
           timestamp_seconds(3600 * floor(unix_seconds(start_time) / 3600)) AS hour_start,
           sum(value) FILTER (WHERE data_type = 'steps') AS steps,
           avg(value) FILTER (WHERE data_type = 'heart_rate' AND value > 0) AS avg_bpm
    FROM staging
    WHERE start_date >= :start_date AND start_date < :end_date
      AND start_time >= :start_datetime AND start_time < :end_datetime
    GROUP BY ALL
    HAVING steps >= 1000
"""

_VERSION_COLUMNS = (*POINT_KEY, "end_time", "value", "extracted_at")


def replace_staging_interval(
    spark: SparkSession,
    data_dir: str,
    staged_at: Moment = "2026-03-20",
    reloaded: RunWindow = RELOAD_WINDOW,
    withdrawn: RunWindow = DELETE_WINDOW,
) -> DataFrame:
    """Build staging as of ``staged_at``, reload one interval, delete another, and return the table."""
    dataset = Dataset(spark, data_dir)
    staging = _create_staging_table(_get_points_as_of(dataset, staged_at))
    staging.replace(dataset.points(reloaded), reloaded)
    staging.replace(dataset.points().limit(0), withdrawn)
    return staging.read().select(*_VERSION_COLUMNS)


def replace_weekly_interval(
    spark: SparkSession,
    data_dir: str,
    reported_at: Moment = "2026-03-19",
    window: RunWindow = MIDWEEK_WINDOW,
) -> DataFrame:
    """Build the weekly report as of ``reported_at``, then fully recompute each week that overlaps ``window``."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_report(warehouse, WEEKLY, Run(), _get_points_as_of(dataset, reported_at))
    refresh_report(warehouse, WEEKLY, Run(window), dataset.points())
    return warehouse[WEEKLY].read().drop("days_with_data")


def merge_staging_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert response points into staging (newer extractions only) and return each row with its merge action."""
    dataset = Dataset(spark, data_dir)
    staging = Warehouse.scratch(spark)[AUDITED_STAGING]
    staging.append(dataset.points().withColumn("merge_action", F.lit("kept")))
    accepted_df = filter_accepted(
        decode_responses(dataset.feed_responses(), dataset.feeds())
    )
    merge(staging, staged_points(accepted_df), newer_by=["extracted_at"])
    return staging.read().select(*_VERSION_COLUMNS, "merge_action")


def delete_insert_subject_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace staged points by subject, metric and day, dropping points that the responses no longer contain."""
    dataset = Dataset(spark, data_dir)
    staging = _create_staging_table(dataset.points())
    # A point outside the requested range must not trigger deletion of the rest of its day.
    accepted_df = filter_accepted(
        decode_responses(dataset.feed_responses(), dataset.feeds())
    ).filter(in_requested_range())
    delete_insert(staging, staged_points(accepted_df), on=SERIES_KEY)
    return staging.read().select(*_VERSION_COLUMNS)


def current_points_view(
    spark: SparkSession, data_dir: str, published_at: Moment = "2026-04-01"
) -> DataFrame:
    """Return the point count and latest point per series, using a view created before the last load."""
    raw_table = Warehouse.scratch(spark)[RAW]
    earlier_df, later_df = split_by_extraction(
        Dataset(spark, data_dir).raw_points(), published_at
    )
    raw_table.append(earlier_df)
    create_current_points_view(raw_table, "current_points")
    raw_table.append(later_df)
    latest = F.struct(
        F.col("start_time").alias("latest_start"),
        F.col("value").alias("latest_value"),
        "extracted_at",
    )
    return (
        spark.table("current_points")
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("points"), F.max(latest).alias("latest"))
        .select(*SERIES_KEY, "points", "latest.*")
    )


def windowed_user_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = HOURLY_ACTIVITY_SQL,
    window: RunWindow = REPORT_WINDOW,
) -> DataFrame:
    """Run a user's ``sql`` over ``staging`` for ``window``. Defaults to activity per hour and metric."""
    return run_windowed_sql(
        spark, sql, window, {STAGING.name: Dataset(spark, data_dir).points()}
    )


def maintain_user_report(
    spark: SparkSession,
    data_dir: str,
    name: str = "active_hours",
    sql: str = ACTIVE_HOURS_SQL,
    key: str = "hour_start",
    created_at: Moment = "2026-03-25",
    window: RunWindow = LATE_MARCH_WINDOW,
    full_refresh: bool = False,
) -> DataFrame:
    """Materialize a user's ``sql`` as of ``created_at``, refresh only ``window``, and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    report = UserReport(name, sql, key)
    warehouse[STAGING].append(_get_points_as_of(dataset, created_at))
    maintain_report(warehouse, report, ALL_TIME)
    warehouse[STAGING].replace(dataset.points(), ALL_TIME)
    return maintain_report(warehouse, report, window, full_refresh).read()


def compact_raw_log(
    spark: SparkSession, data_dir: str, horizon: Moment = "2026-03-18"
) -> DataFrame:
    """Load the raw log in batches, drop versions superseded as of ``horizon``, and return the log."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in deliveries(Dataset(spark, data_dir).raw_points()):
        warehouse[RAW].add_untracked(batch_df)
    compact_raw(warehouse, horizon)
    return warehouse[RAW].read()


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts missing from ``subjects`` across all tables and return row counts before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = bootstrap(Warehouse.scratch(spark), dataset.raw_points())
    inputs = zip(
        INPUT_TABLES,
        (dataset.feed_responses(), dataset.run_requests(), dataset.source_catalogs()),
    )
    run_concurrently(
        spark, *(partial(warehouse[spec].append, df) for spec, df in inputs)
    )
    stored_ids_df = union_by_name(
        warehouse[spec].read().select("subject_id") for spec in (RAW, *INPUT_TABLES)
    ).distinct()
    return erase_accounts(
        warehouse, stored_ids_df.join(dataset.subjects(), "subject_id", "left_anti")
    )


def _get_points_as_of(dataset: Dataset, as_of: Moment) -> DataFrame:
    earlier_df, _ = split_by_extraction(dataset.raw_points(), as_of)
    return staged_points(earlier_df)


def _create_staging_table(points_df: DataFrame) -> Table:
    staging = Warehouse.scratch(points_df.sparkSession)[STAGING]
    staging.append(points_df)
    return staging
