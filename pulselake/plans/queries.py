"""Preconfigured runs of the batch jobs.

Each builds a scratch warehouse from the exported tables in ``data_dir``, runs one job against it and
returns the stored output, so jobs can be tested without affecting production tables.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.metrics import HEART_RATE, SLEEP
from pulselake.operators.frames import split_by_extraction, union_by_name
from pulselake.operators.reports import daily_steps
from pulselake.periods import ALL_TIME, Moment, RunWindow
from pulselake.plans.changed import refresh_changed
from pulselake.plans.ingest import ingest
from pulselake.plans.publish import CHECKED_DAILY, publish_checked_daily
from pulselake.plans.refresh import (
    bootstrap,
    load,
    record_checks,
    refresh,
    refresh_report,
    refresh_staging,
)
from pulselake.plans.requested import REQUESTED_STAGING, apply_requests
from pulselake.plans.runs import DEFAULT_LOOKBACK_DAYS, Run
from pulselake.quality.audits import SqlCheck
from pulselake.quality.rules import ChecksFailed
from pulselake.session import cached, materialize
from pulselake.sources.dataset import Dataset
from pulselake.sources.landing import LandingZone
from pulselake.sources.responses import decode_responses, filter_rejected
from pulselake.warehouse.layout import (
    CHECK_RESULTS,
    DAILY,
    RAW,
    REJECTED_POINTS,
    SLEEP_STAGE_HOURS,
    STAGING,
    WEEKLY,
    Warehouse,
    expand_to_table_grain,
)
from pulselake.warehouse.table import TableSpec
from pulselake.warehouse.upserts import insert_missing

NO_DUPLICATES = SqlCheck(
    "no_duplicate_records",
    "SELECT count(*) - count(DISTINCT subject_id, data_type, start_time) FROM staging",
    blocking=True,
)
POSITIVE_HEART_RATE = SqlCheck(
    "positive_heart_rate",
    "SELECT count(*) FROM staging WHERE data_type = 'heart_rate' AND value <= 0",
)

# The heart rate check is non-blocking in the first run and blocking in the second.
CHECKED_RUNS = (
    (
        RunWindow.between("2026-03-22", "2026-03-26"),
        (NO_DUPLICATES, POSITIVE_HEART_RATE),
    ),
    (
        RunWindow.between("2026-03-26", "2026-04-01"),
        (NO_DUPLICATES, replace(POSITIVE_HEART_RATE, blocking=True)),
    ),
)


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed responses, append them to the raw log and return the full log."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse[RAW].add_untracked(dataset.raw_points())
    ingest(warehouse, _land_responses(dataset), dataset.feeds())
    return warehouse[RAW].read()


def rejected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses and points that cannot be ingested, and return them with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    quarantine = Warehouse.scratch(spark)[REJECTED_POINTS]
    with cached(
        filter_rejected(decode_responses(dataset.feed_responses(), dataset.feeds()))
    ) as rejected:
        insert_missing(quarantine, rejected)
    return quarantine.read().drop("content")


def stage_points(
    spark: SparkSession, data_dir: str, window: RunWindow = ALL_TIME
) -> DataFrame:
    """Build and check the staging table: the latest version of each point, with duration and sleep stage."""
    warehouse = Warehouse.scratch(spark)
    refresh_staging(warehouse, Run(window), Dataset(spark, data_dir).raw_points(window))
    record_checks(warehouse, [STAGING], window)
    return warehouse[STAGING].read()


def daily_report(
    spark: SparkSession, data_dir: str, window: RunWindow = ALL_TIME
) -> DataFrame:
    """Publish and check each subject's daily steps, mean heart rate and hours of sleep."""
    return _publish_report(Dataset(spark, data_dir), DAILY, window).drop("points")


def weekly_report(
    spark: SparkSession, data_dir: str, window: RunWindow = ALL_TIME
) -> DataFrame:
    """Publish and check each subject's weekly steps, mean heart rate and sleep per recorded day."""
    return _publish_report(Dataset(spark, data_dir), WEEKLY, window)


def sleep_stage_report(
    spark: SparkSession, data_dir: str, window: RunWindow = ALL_TIME
) -> DataFrame:
    """Publish sleep hours by subject, day and sleep stage."""
    return _publish_report(Dataset(spark, data_dir), SLEEP_STAGE_HOURS, window)


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    start_date: Moment = "2026-03-30",
    end_date: Moment = "2026-04-13",
) -> DataFrame:
    """Ingest the landed responses, then refresh and check staging and reports for a window. Return the reports."""
    dataset = Dataset(spark, data_dir)
    run = Run(RunWindow.between(start_date, end_date))
    warehouse = bootstrap(Warehouse.scratch(spark), dataset.raw_points())
    load(warehouse, _land_responses(dataset), dataset.feeds(), run)
    return read_all_reports(warehouse)


def backfill_full_refresh(
    spark: SparkSession,
    data_dir: str,
    start_date: Moment = "2026-03-01",
    end_date: Moment = "2026-03-29",
    full_refresh: bool = True,
) -> DataFrame:
    """Discard staging and the reports and rebuild them from one window of the raw log. Return the reports."""
    run = Run(RunWindow.between(start_date, end_date), full_refresh=full_refresh)
    warehouse = bootstrap(
        Warehouse.scratch(spark), Dataset(spark, data_dir).raw_points()
    )
    refresh(warehouse, run)
    return read_all_reports(warehouse)


def daily_scheduled_run(
    spark: SparkSession, data_dir: str, run_date: Moment = "2026-04-01"
) -> DataFrame:
    """Append rows extracted on or after ``run_date`` and refresh the previous day. Return the reports."""
    warehouse = _build_stale_warehouse(Dataset(spark, data_dir), run_date)
    refresh(warehouse, Run.daily(run_date))
    return read_all_reports(warehouse)


def late_data_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: Moment = "2026-04-01",
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Reprocess the days before ``as_of`` for late-arriving points. Return the daily report with old and new values."""
    run = Run.sweep(as_of, lookback_days)
    warehouse = _build_stale_warehouse(Dataset(spark, data_dir), as_of)
    daily = warehouse[DAILY]
    before_columns = {
        "value_before": F.col("metric_value"),
        "points_before": F.col("points"),
    }
    snapshot = materialize(
        daily.read(run.period)
        .withColumns(before_columns)
        .select(*DAILY.key, *before_columns)
    )
    refresh(warehouse, run)
    refreshed = (
        daily.read(run.period)
        .join(snapshot, list(DAILY.key), "left")
        .fillna({"points_before": 0})
    )
    return refreshed.unionByName(
        daily.read()
        .filter(~run.period.holds(DAILY.row_instant()))
        .withColumns(before_columns)
    )


def refresh_changed_days(
    spark: SparkSession, data_dir: str, last_refresh: Moment = "2026-04-01"
) -> DataFrame:
    """Refresh every subject-day with rows appended since ``last_refresh``, regardless of age. Return the reports."""
    warehouse = _build_stale_warehouse(Dataset(spark, data_dir), last_refresh)
    refresh_changed(warehouse)
    return read_all_reports(warehouse)


def refresh_with_blocking_checks(
    spark: SparkSession,
    data_dir: str,
    last_refresh: Moment = "2026-03-25",
    runs: Sequence[tuple[RunWindow, Sequence[SqlCheck]]] = CHECKED_RUNS,
) -> DataFrame:
    """Refresh each window with custom checks. Return the check results and table row counts after each run."""
    warehouse = _build_stale_warehouse(Dataset(spark, data_dir), last_refresh)
    run_results = []
    for run_no, (window, checks) in enumerate(runs, start=1):
        started_at, published = datetime.now(UTC), False
        with suppress(ChecksFailed):
            refresh(warehouse, Run(window), checks=checks)
            published = True
        custom_results = (
            warehouse[CHECK_RESULTS]
            .read(RunWindow(started_at))
            .filter(F.col("table_name").isNull())
        )
        columns = (
            "check_name",
            "blocking",
            "observed",
            "passed",
            F.lit(published).alias("published"),
        )
        run_results.append(
            materialize(
                custom_results.select(
                    F.lit(run_no).alias("run_no"), *columns, *_table_sizes(warehouse)
                )
            )
        )
    return union_by_name(run_results)


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a load after the staging write, then retry. Return the daily report."""

    def interrupt_after_staging(layer: str) -> None:
        if layer == STAGING.name:
            raise InterruptedError

    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_load = partial(
        load, warehouse, _land_responses(dataset), dataset.feeds(), Run(name="drill")
    )
    with suppress(InterruptedError):
        run_load(on_written=interrupt_after_staging)
    run_load()
    return warehouse[DAILY].read()


def refresh_selected_metrics(
    spark: SparkSession, data_dir: str, metrics: Collection[str] = (HEART_RATE, SLEEP)
) -> DataFrame:
    """Load only ``metrics`` (by default the late-arriving ones), leaving others unchanged. Return the daily report."""
    dataset = Dataset(spark, data_dir)
    warehouse = bootstrap(Warehouse.scratch(spark), dataset.raw_points())
    load(warehouse, _land_responses(dataset), dataset.feeds(), Run.of_metrics(metrics))
    return warehouse[DAILY].read().drop("points")


def refresh_requested_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each account's run requests, in order, to a shared staging table and return that table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    apply_requests(
        warehouse, dataset.raw_points(), dataset.run_requests(), dataset.feeds()
    )
    return warehouse[REQUESTED_STAGING].read()


def publish_checked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the points that fail a staging check and publish the daily report without them."""
    warehouse = Warehouse.scratch(spark)
    with cached(Dataset(spark, data_dir).points()) as staged:
        publish_checked_daily(warehouse, staged)
    return warehouse[CHECKED_DAILY].read()


def read_all_reports(warehouse: Warehouse) -> DataFrame:
    """Union the three stored reports with a common schema: ``report, subject_id, bucket, label, amount``."""
    columns = {
        DAILY: ("data_type", "metric_value"),
        WEEKLY: ("data_type", "metric_value"),
        SLEEP_STAGE_HOURS: ("sleep_stage", "duration_hours"),
    }
    return union_by_name(
        warehouse[report]
        .read()
        .select(F.lit(report.name), "subject_id", report.day, *label_and_amount)
        .toDF("report", "subject_id", "bucket", "label", "amount")
        for report, label_and_amount in columns.items()
    )


def _table_sizes(warehouse: Warehouse) -> list[Column]:
    names = {
        STAGING: "staging_rows",
        DAILY: "daily_rows",
        WEEKLY: "weekly_rows",
        SLEEP_STAGE_HOURS: "sleep_stage_rows",
    }
    steps = (
        daily_steps(warehouse[DAILY].read())
        .agg(F.sum("steps"))
        .scalar()
        .alias("reported_steps")
    )
    return [
        *(
            warehouse[spec].read().agg(F.count("*")).scalar().alias(name)
            for spec, name in names.items()
        ),
        steps,
    ]


def _land_responses(dataset: Dataset) -> DataFrame:
    return LandingZone.scratch(dataset.spark).land(dataset.feed_responses()).read()


def _publish_report(
    dataset: Dataset, report: TableSpec, window: RunWindow
) -> DataFrame:
    warehouse = Warehouse.scratch(dataset.spark)
    refresh_report(
        warehouse,
        report,
        Run(window),
        dataset.points(expand_to_table_grain(window, report)),
    )
    if report.rules:
        record_checks(warehouse, [report], window)
    return warehouse[report].read()


def _build_stale_warehouse(dataset: Dataset, last_refresh: Moment) -> Warehouse:
    """Build a warehouse with a complete raw log and downstream tables as of ``last_refresh``."""
    initial_rows, new_rows = split_by_extraction(dataset.raw_points(), last_refresh)
    warehouse = bootstrap(Warehouse.scratch(dataset.spark), initial_rows)
    warehouse[RAW].append(new_rows)
    return warehouse
