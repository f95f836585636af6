"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from __future__ import annotations

import inspect
from argparse import Namespace
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pulselake import schemas
from pulselake.catalog import discover_queries
from pulselake.plans.changed import refresh_changed
from pulselake.plans.publish import publish_checked_daily
from pulselake.plans.refresh import bootstrap, check_warehouse, load, refresh
from pulselake.plans.requested import apply_requests
from pulselake.plans.runs import Run
from pulselake.plans.sync import backfill_gaps, sync, sync_catalogs
from pulselake.quality.audits import run_sql_checks
from pulselake.quality.rules import require_passed
from pulselake.session import build_session, cached
from pulselake.sources.archive import read_archive, write_archive
from pulselake.sources.extraction import extract
from pulselake.sources.feeds import load_feeds
from pulselake.sources.landing import LandingZone
from pulselake.streaming import insights, loads, monitors
from pulselake.streaming.runner import run_available_now
from pulselake.warehouse.compaction import compact_raw
from pulselake.warehouse.erasure import erase_accounts
from pulselake.warehouse.layout import RAW, STAGING, Warehouse
from pulselake.warehouse.user_reports import maintain_report
from pulselake.warehouse.views import create_current_points_view, run_windowed_sql

MONITORS = {
    "freshness": monitors.watch_freshness,
    "load-quality": monitors.count_load_quality,
}

RAW_LOG_STREAMS = {
    "staging": loads.maintain_staging,
    "step-goal": insights.track_step_goal,
    "nights": insights.track_nights,
    "heart-rate-by-stage": insights.track_heart_rate_by_stage,
    **MONITORS,
}


class WarehouseNotFoundError(FileNotFoundError):
    """Raised for a missing warehouse. Otherwise a mistyped path would read as empty and pass every check."""


def extract_requested(options: Namespace) -> None:
    """Fetch data for valid run requests and write the responses to the landing zone."""
    spark = build_session(options.master)
    requests_df = _read(spark, options.requests, schemas.RUN_REQUESTS)
    feeds = load_feeds(spark, options.feeds)
    landing_zone = LandingZone(spark, options.landing)
    extract(requests_df, feeds, options.fetch, landing_zone, options.call_policy)


def fetch_catalogs(options: Namespace) -> None:
    """Fetch each account's feed catalog for source_diagnostic and the other catalog queries."""
    warehouse = _warehouse(options, may_be_new=True)
    subjects_df = _read(warehouse.spark, options.subjects, schemas.SUBJECTS)
    sync_catalogs(
        warehouse, subjects_df, options.list_sources, policy=options.call_policy
    )


def start_warehouse(options: Namespace) -> None:
    """Bootstrap an empty warehouse from an existing raw log."""
    warehouse = _warehouse(options, may_be_new=True)
    bootstrap(warehouse, _read(warehouse.spark, options.raw, schemas.RAW_POINTS))


def refresh_window(options: Namespace) -> None:
    """Refresh staging and reports for a window; --full-refresh backfills it and discards their other rows."""
    _execute_run(options, Run(options.window, options.metrics, options.full_refresh))


def refresh_yesterday(options: Namespace) -> None:
    """Run the scheduled refresh for the day before the run date."""
    _execute_run(options, Run.daily(options.run_date))


def sweep_late_data(options: Namespace) -> None:
    """Refresh the lookback window to pick up late-arriving and updated points."""
    _execute_run(options, Run.sweep(options.as_of, options.lookback_days))


def refresh_appended(options: Namespace) -> None:
    """Refresh only the (subject, day) pairs with rows appended since this command last ran."""
    refresh_changed(_warehouse(options)).show(truncate=False)


def store_report(options: Namespace) -> None:
    """Materialize a SQL file's result as a table under user_reports, overwriting only the rows in a window."""
    maintain_report(
        _warehouse(options), options.report, options.window, options.full_refresh
    )


def compact(options: Namespace) -> None:
    """Compact the raw log by dropping versions superseded before the retention horizon."""
    compact_raw(_warehouse(options), options.horizon)


def erase(options: Namespace) -> None:
    """Delete accounts from the raw log, staging, reports and stored inputs, and record the counts."""
    warehouse = _warehouse(options)
    erase_accounts(
        warehouse, _read(warehouse.spark, options.accounts, "subject_id BIGINT")
    ).filter("erased").show()


def refetch_gaps(options: Namespace) -> None:
    """Backfill a window by refetching and loading only the days missing for each account and metric."""
    warehouse = _warehouse(options)
    feeds = load_feeds(warehouse.spark, options.feeds)
    backfill_gaps(
        warehouse, feeds, options.fetch, options.window, policy=options.call_policy
    ).show(truncate=False)


def refresh_requested(options: Namespace) -> None:
    """Build requested_staging from per-account run requests and list the invalid requests."""
    warehouse = _warehouse(options)
    requests_df = _read(warehouse.spark, options.requests, schemas.RUN_REQUESTS)
    apply_requests(
        warehouse,
        warehouse[RAW].read(),
        requests_df,
        load_feeds(warehouse.spark, options.feeds),
    )


def publish_checked(options: Namespace) -> None:
    """Quarantine a window's invalid points and publish checked_daily from the rest if its checks pass."""
    warehouse = _warehouse(options)
    publish_checked_daily(
        warehouse, warehouse[STAGING].read(options.window.whole_days()), options.window
    )


def publish_view(options: Namespace) -> None:
    """Register a non-materialized view of the raw log's current points in the Spark catalog."""
    create_current_points_view(_warehouse(options)[RAW], options.name, temporary=False)


def archive_window(options: Namespace) -> None:
    """Copy a window of the raw log into the monthly archive."""
    write_archive(_warehouse(options)[RAW].read(options.window), options.archive)


def restore_window(options: Namespace) -> None:
    """Append a window of the monthly archive to the raw log and refresh that window."""
    warehouse = _warehouse(options, may_be_new=True)
    warehouse[RAW].append(
        read_archive(warehouse.spark, options.archive, options.metrics, options.window)
    )
    refresh(warehouse, Run(options.window, options.metrics)).show(truncate=False)


def stream_responses(options: Namespace) -> None:
    """Stream new responses from the landing zone through every warehouse layer."""
    warehouse = _warehouse(options, may_be_new=True)
    responses_df = LandingZone(warehouse.spark, options.landing).stream(
        maxBytesPerTrigger=options.batch_bytes
    )
    run_available_now(
        loads.maintain_warehouse(
            responses_df, warehouse, load_feeds(warehouse.spark, options.feeds)
        )
    )


def follow_raw_log(options: Namespace) -> None:
    """Incrementally update one table from new rows in the raw log."""
    warehouse = _warehouse(options)
    raw_df = warehouse[RAW].stream(maxBytesPerTrigger=options.batch_bytes)
    with (
        monitors.limit_state_partitions(warehouse.spark)
        if options.job in MONITORS
        else nullcontext()
    ):
        run_available_now(RAW_LOG_STREAMS[options.job](raw_df, warehouse))


def check(options: Namespace) -> None:
    """Run built-in and custom data quality checks on the stored tables without modifying them."""
    warehouse = _warehouse(options)
    results_df = check_warehouse(warehouse, period=options.window)
    if options.custom:
        custom_results_df = run_sql_checks(
            warehouse.spark, warehouse.layers_by_name(options.window), options.custom
        )
        results_df = results_df.unionByName(custom_results_df, allowMissingColumns=True)
    with cached(results_df):
        results_df.show(results_df.count(), truncate=False)
        require_passed(results_df)


def run_sql(options: Namespace) -> None:
    """Run a SQL file against the stored tables, passing the window bounds as parameters."""
    warehouse = _warehouse(options)
    _write_or_show(
        run_windowed_sql(
            warehouse.spark, options.sql, options.window, warehouse.layers_by_name()
        ),
        options.output,
    )


def run_query(options: Namespace) -> None:
    """Run a built-in query on a directory of input tables or on a warehouse."""
    query = discover_queries()[options.name]
    _write_or_show(
        query(build_session(options.master), options.data, **options.settings),
        options.output,
    )


def list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _warehouse(options: Namespace, may_be_new: bool = False) -> Warehouse:
    warehouse = Warehouse(build_session(options.master), options.warehouse)
    if not (may_be_new or warehouse[RAW].exists()):
        raise WarehouseNotFoundError(f"there is no warehouse at {warehouse.root}")
    return warehouse


def _read(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return spark.read.schema(columns).parquet(path)


def _execute_run(options: Namespace, run: Run) -> None:
    """Execute ``run`` using the source selected in ``options``: the API, the landing zone or the raw log."""
    warehouse = _warehouse(options, may_be_new=bool(options.fetch or options.landing))
    spark = warehouse.spark
    run = replace(run, name=options.run_name)
    check_kwargs = {"strict": options.strict, "checks": options.custom}
    feeds = load_feeds(spark, options.feeds) if options.feeds else []
    if options.fetch:
        subjects_df = _read(spark, options.subjects, schemas.SUBJECTS)
        results_df = sync(
            warehouse,
            subjects_df,
            feeds,
            options.fetch,
            run,
            policy=options.call_policy,
            **check_kwargs,
        )
    elif options.landing:
        results_df = load(
            warehouse,
            LandingZone(spark, options.landing).read(),
            feeds,
            run,
            **check_kwargs,
        )
    else:
        results_df = refresh(warehouse, run, **check_kwargs)
    results_df.show(truncate=False)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)
