"""Compare every query expressible in SQL with its reference SQL on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pulselake.diagnostics import queries as diagnostics
from pulselake.diagnostics import sql as diagnostics_sql
from pulselake.insights import queries as insights
from pulselake.insights import sql as insights_sql
from pulselake.operators import skew
from pulselake.plans import queries as plans
from pulselake.plans import sql as plans_sql
from pulselake.quality import queries as quality
from pulselake.quality import sql as quality_sql
from pulselake.sources import queries as sources
from pulselake.sources import sql as sources_sql
from pulselake.streaming import queries as streaming
from pulselake.streaming import sql as streaming_sql
from pulselake.warehouse import queries as warehouse
from pulselake.warehouse import sql as warehouse_sql
from tests.comparing import assert_same_rows, run_sql

REFERENCE_SQL = {
    sources.plan_extraction_requests: sources_sql.REQUEST_RANGES,
    sources.list_source_catalog: sources_sql.LISTED_FEEDS,
    sources.enrich_from_lookup: sources_sql.POINTS_BY_DEVICE,
    sources.load_monthly_files: sources_sql.ARCHIVED_STEPS_AND_SLEEP,
    plans.ingest_responses: plans_sql.RAW_AFTER_INGEST,
    plans.rejected_points: plans_sql.REJECTS,
    plans.stage_points: plans_sql.STAGED_POINTS,
    plans.daily_report: plans_sql.DAILY_REPORT,
    plans.weekly_report: plans_sql.WEEKLY_REPORT,
    plans.sleep_stage_report: plans_sql.SLEEP_STAGE_REPORT,
    plans.refresh_all_layers: plans_sql.REPORTS_AFTER_LOAD,
    plans.backfill_full_refresh: plans_sql.REPORTS_AFTER_BACKFILL,
    plans.daily_scheduled_run: plans_sql.REPORTS_AFTER_DAILY_RUN,
    plans.late_data_sweep: plans_sql.DAILY_AROUND_SWEEP,
    plans.refresh_changed_days: plans_sql.ALL_REPORTS,
    plans.refresh_with_blocking_checks: plans_sql.CHECKED_RUN_OUTCOMES,
    plans.refresh_after_stop: plans_sql.DAILY_FROM_RESPONSES,
    plans.refresh_selected_metrics: plans_sql.DAILY_AFTER_HEART_RATE_AND_SLEEP,
    plans.refresh_requested_windows: plans_sql.POINTS_AFTER_REQUESTS,
    plans.publish_checked_report: plans_sql.DAILY_OF_PASSING_POINTS,
    warehouse.replace_staging_interval: warehouse_sql.STAGING_AFTER_REPLACEMENTS,
    warehouse.replace_weekly_interval: warehouse_sql.WEEKLY_AFTER_MIDWEEK_UPDATE,
    warehouse.merge_staging_points: warehouse_sql.STAGING_AFTER_MERGE,
    warehouse.delete_insert_subject_days: warehouse_sql.STAGING_AFTER_DELETE_INSERT,
    warehouse.current_points_view: warehouse_sql.LATEST_POINT_PER_SERIES,
    warehouse.maintain_user_report: warehouse_sql.ACTIVE_HOURS_AFTER_UPDATE,
    warehouse.compact_raw_log: warehouse_sql.COMPACTED_LOG,
    warehouse.erase_closed_accounts: warehouse_sql.ERASURE_COUNTS,
    warehouse.windowed_user_sql: warehouse_sql.HOURLY_ACTIVITY_IN_MARCH,
    quality.quality_check_suite: quality_sql.DECLARED_CHECK_RESULTS,
    quality.check_primary_keys: quality_sql.KEY_VIOLATIONS,
    quality.custom_sql_checks: quality_sql.PLAUSIBILITY_RESULTS,
    quality.column_rule_checks: quality_sql.INPUT_RULE_RESULTS,
    quality.layer_row_counts: quality_sql.LAYER_SUMMARIES,
    diagnostics.source_diagnostic: diagnostics_sql.HEART_RATE_DIAGNOSIS,
    diagnostics.feed_point_counts: diagnostics_sql.RECENT_POINT_COUNTS,
    diagnostics.latest_feed_point: diagnostics_sql.LATEST_POINTS,
    diagnostics.trace_staged_points: diagnostics_sql.POINT_LINEAGE,
    diagnostics.top_origin_sources: diagnostics_sql.TOP_ORIGINS,
    diagnostics.payload_key_profile: diagnostics_sql.KEY_PROFILE,
    diagnostics.upstream_deleted_points: diagnostics_sql.DELETED_UPSTREAM,
    diagnostics.unanswered_ranges: diagnostics_sql.UNANSWERED_RANGES,
    diagnostics.heart_rate_sources: diagnostics_sql.OFFERED_HEART_RATE_FEEDS,
    diagnostics.accounts_sharing_devices: diagnostics_sql.DEVICE_GROUPS,
    diagnostics.conflicting_versions: diagnostics_sql.CONFLICTS,
    diagnostics.point_version_history: diagnostics_sql.VERSION_HISTORY,
    diagnostics.daily_report_restatements: diagnostics_sql.RESTATEMENTS,
    diagnostics.overlapping_points: diagnostics_sql.OVERLAPS,
    diagnostics.sync_lag_by_device: diagnostics_sql.SYNC_LAG,
    diagnostics.lookback_coverage: diagnostics_sql.LOOKBACK_YIELD,
    diagnostics.missing_data_gaps: diagnostics_sql.GAPS,
    diagnostics.approx_heavy_subjects: diagnostics_sql.HEAVY_SUBJECTS,
    insights.last_month_overview: insights_sql.MARCH_OVERVIEW,
    insights.rolling_metric_trends: insights_sql.ROLLING_MEANS,
    insights.monthly_trends: insights_sql.MONTHLY_FIGURES,
    insights.steps_sleep_correlation: insights_sql.STEPS_AGAINST_SLEEP,
    insights.step_goal_progress: insights_sql.GOAL_PROGRESS,
    insights.step_goal_streaks: insights_sql.GOAL_STREAKS,
    insights.activity_day_levels: insights_sql.DAY_LEVELS,
    insights.steps_without_overlap: insights_sql.STEPS_COUNTED_ONCE,
    insights.sustained_walks: insights_sql.WALKS,
    insights.weekly_step_ranks: insights_sql.WEEKLY_RANKS,
    insights.sleep_stage_timeline: insights_sql.STAGE_TIMELINE,
    insights.sleep_stage_share: insights_sql.STAGE_SHARES,
    insights.deep_rem_ratio: insights_sql.DEEP_TO_REM,
    insights.sleep_nights: insights_sql.NIGHTS,
    insights.sleep_efficiency: insights_sql.NIGHT_EFFICIENCY,
    insights.sleep_regularity: insights_sql.SLEEP_REGULARITY,
    insights.sleep_hours_without_overlap: insights_sql.HOURS_WITHOUT_OVERLAP,
    insights.sleep_stage_transitions: insights_sql.STAGE_TRANSITIONS,
    insights.heart_rate_by_sleep_stage: insights_sql.PULSE_BY_STAGE,
    insights.heart_rate_by_activity_state: insights_sql.PULSE_BY_ACTIVITY,
    insights.heart_rate_resample: insights_sql.PULSE_ON_GRID,
    insights.heart_rate_zone_minutes: insights_sql.ZONE_MINUTES,
    insights.resting_heart_rate_trend: insights_sql.RESTING_TREND,
    insights.resting_heart_rate_alerts: insights_sql.RESTING_ALERTS,
    insights.daily_split_at_midnight: insights_sql.AMOUNTS_SPLIT_AT_MIDNIGHT,
    insights.local_day_report: insights_sql.LOCAL_DAILY_REPORT,
    insights.weekday_hour_profile: insights_sql.TYPICAL_WEEK,
    streaming.stream_refresh: streaming_sql.REPORTS_FROM_RESPONSES,
    streaming.stream_ingest_responses: streaming_sql.POINTS_RECEIVED_ONCE,
    streaming.stream_current_points: plans_sql.STAGED_POINTS,
    streaming.stream_step_goal_reached: streaming_sql.GOALS_REACHED,
    streaming.stream_sleep_nights: streaming_sql.NIGHT_SPANS,
    streaming.stream_heart_rate_by_sleep_stage: insights_sql.PULSE_BY_STAGE,
    streaming.stream_feed_freshness: streaming_sql.FEED_FRESHNESS,
    streaming.stream_load_quality: streaming_sql.LOAD_QUALITY,
}

# Excluded from comparison because each engine serializes JSON differently.
JSON_COLUMNS = ("latest_point", "point_json")


@pytest.fixture(scope="module")
def results(spark, query, small_data, odd_data, no_data):
    """Map each data directory to a future for ``query``'s result. Small jobs mostly wait, so they run concurrently."""

    def run_query(data_dir):
        return query(spark.newSession(), data_dir).drop(*JSON_COLUMNS).toArrow()

    with ThreadPoolExecutor() as pool:
        return {
            data_dir: pool.submit(run_query, data_dir)
            for data_dir in (small_data, odd_data, no_data)
        }


@pytest.mark.parametrize("data", ["small_data", "odd_data", "no_data"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__, scope="module"
)
def test_query_matches_reference_sql(request, results, query, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert (
        expected.num_rows > 0 or data == "no_data"
    ), "the tables do not exercise this query"
    assert_same_rows(results[data_dir].result(), expected)


@pytest.mark.parametrize(
    "query",
    [
        sources.enrich_from_lookup,
        plans.refresh_requested_windows,
        diagnostics.conflicting_versions,
        diagnostics.sync_lag_by_device,
        insights.local_day_report,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_without_broadcast(
    spark, odd_data, monkeypatch, query
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(query(spark, odd_data), run_sql(odd_data, REFERENCE_SQL[query]))
