"""Predefined diagnostic queries on the exported tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.diagnostics import accounts, arrival, estimates, feeds, lineage, versions
from pulselake.metrics import HEART_RATE
from pulselake.operators.frames import get_max_timestamp
from pulselake.periods import RunWindow
from pulselake.sources.dataset import Dataset

RECENT_DAYS = 14
GAP_WINDOW = RunWindow.between("2026-02-09", "2026-04-01")


def source_diagnostic(
    spark: SparkSession, data_dir: str, metric: str = HEART_RATE
) -> DataFrame:
    """Diagnose a missing metric (heart rate by default) per account: available feeds, status and latest point."""
    data = Dataset(spark, data_dir)
    responses = data.feed_responses()
    return feeds.diagnose_metric(
        data.source_catalogs(),
        responses,
        data.feeds(),
        metric,
        _get_recent_window(responses),
    )


def feed_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per account and feed over the last 14 days, flagging empty feeds."""
    responses = Dataset(spark, data_dir).feed_responses()
    return feeds.count_points_by_feed(responses, _get_recent_window(responses))


def latest_feed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest point per account and feed, both decoded and as JSON, for inspection."""
    return feeds.get_latest_points(Dataset(spark, data_dir).feed_responses())


def trace_staged_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each point staged from the responses to its source response and original fields."""
    data = Dataset(spark, data_dir)
    return lineage.trace_point_lineage(data.feed_responses(), data.feeds())


def top_origin_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten device feeds by point count."""
    return feeds.get_top_origins(Dataset(spark, data_dir).feed_responses())


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in each feed's payloads to detect missing and unexpected fields."""
    return feeds.profile_json_keys(Dataset(spark, data_dir).feed_responses())


def upstream_deleted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged points deleted upstream, which an append-only load would retain indefinitely."""
    data = Dataset(spark, data_dir)
    return feeds.find_upstream_deletes(
        data.points(), data.feed_responses(), data.feeds()
    )


def unanswered_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges for which every request to a feed failed, as windows to retry."""
    return feeds.find_failed_ranges(Dataset(spark, data_dir).feed_responses())


def heart_rate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every heart-rate feed seen in each account's catalogs, and whether it is ingested."""
    data = Dataset(spark, data_dir)
    return accounts.list_available_sources(
        data.source_catalogs(), data.feeds(), HEART_RATE
    )


def accounts_sharing_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared physical devices, whose readings may be double-counted."""
    return accounts.group_accounts_by_device(Dataset(spark, data_dir).source_catalogs())


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points with conflicting rows in their latest extraction, along with the version that staging keeps."""
    return versions.find_version_conflicts(Dataset(spark, data_dir).raw_points())


def point_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each point's change history from the raw log, with a validity interval per revision."""
    return versions.history(Dataset(spark, data_dir).raw_points())


def daily_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily metric value as of every extraction, reflecting late-arriving and revised points."""
    return versions.compute_restatements(Dataset(spark, data_dir).raw_points())


def overlapping_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged points that overlap earlier ones, causing reports to double-count their time."""
    return versions.overlaps(Dataset(spark, data_dir).points())


def sync_lag_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sync lag per device kind and metric."""
    data = Dataset(spark, data_dir)
    return arrival.compute_sync_lag(
        data.raw_points(), data.subjects(), data.device_models()
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points captured by lookback windows of 1 to 14 days, to help choose a window length."""
    return arrival.compute_lookback_coverage(Dataset(spark, data_dir).raw_points())


def missing_data_gaps(
    spark: SparkSession, data_dir: str, window: RunWindow = GAP_WINDOW
) -> DataFrame:
    """Return the date ranges with missing data per subject and metric, as windows to backfill."""
    return arrival.gaps(
        Dataset(spark, data_dir).raw_points(window.whole_days()), window
    )


def approx_active_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active subjects for each metric per day, week and month."""
    return estimates.estimate_active_subjects(Dataset(spark, data_dir).raw_points())


def approx_heart_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily heart-rate quantiles across all subjects."""
    return estimates.estimate_heart_rate_quantiles(Dataset(spark, data_dir).points())


def approx_raw_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the raw log consists of re-extracted points, without staging it."""
    return estimates.estimate_raw_redundancy(Dataset(spark, data_dir).raw_points())


def approx_heavy_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts that each contribute at least one percent of the raw log's rows."""
    return estimates.find_heavy_hitter_subjects(Dataset(spark, data_dir).raw_points())


def _get_recent_window(responses: DataFrame) -> RunWindow:
    return RunWindow.trailing(get_max_timestamp(responses, "extracted_at"), RECENT_DAYS)
