"""Dashboard queries over the exported tables or the warehouse in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.times import HOUR
from pulselake.insights import activity, days, heart, sleep, trends
from pulselake.metrics import DAILY_STEP_GOAL
from pulselake.periods import Moment, RunWindow
from pulselake.sources.dataset import Dataset
from pulselake.warehouse.layout import DAILY, SLEEP_STAGE_HOURS, WEEKLY

OVERVIEW_DAYS = 30


def last_month_overview(
    spark: SparkSession, data_dir: str, as_of: Moment = "2026-04-01"
) -> DataFrame:
    """Return the main dashboard's daily steps, sleep hours and mean heart rate for the 30 days before ``as_of``."""
    return trends.overview(
        Dataset(spark, data_dir).report(
            DAILY, RunWindow.days_before(as_of, OVERVIEW_DAYS)
        )
    )


def rolling_metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 7-day and 28-day rolling means of each daily metric, for long-term trend lines."""
    return trends.compute_rolling_means(Dataset(spark, data_dir).report(DAILY))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's daily metrics aggregated by month, with a month-over-month comparison."""
    return trends.aggregate_by_month(Dataset(spark, data_dir).report(DAILY))


def steps_sleep_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's correlation between steps and sleep on the same day and each of the next two."""
    return trends.correlate_steps_with_sleep(Dataset(spark, data_dir).report(DAILY))


def step_goal_progress(
    spark: SparkSession, data_dir: str, goal: int = DAILY_STEP_GOAL
) -> DataFrame:
    """Return each subject's daily progress toward the step goal."""
    return activity.compute_goal_progress(Dataset(spark, data_dir).report(DAILY), goal)


def step_goal_streaks(
    spark: SparkSession, data_dir: str, goal: int = DAILY_STEP_GOAL
) -> DataFrame:
    """Return streaks of consecutive days that meet the step goal."""
    return activity.find_goal_streaks(Dataset(spark, data_dir).report(DAILY), goal)


def activity_day_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each subject's days as sedentary, moderate or active by step count."""
    return activity.classify_activity_levels(Dataset(spark, data_dir).report(DAILY))


def steps_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily steps deduplicated across devices, alongside the reported total."""
    return activity.deduplicate_daily_steps(Dataset(spark, data_dir).points())


def sustained_walks(
    spark: SparkSession,
    data_dir: str,
    min_pace: float = activity.MIN_PACE,
    total_from_hours: float = activity.MIN_SUMMARY_DURATION / HOUR,
) -> DataFrame:
    """Return walks of at least ten minutes with their pace, to distinguish exercise from incidental steps."""
    return activity.detect_walks(
        Dataset(spark, data_dir).points(), min_pace, total_from_hours * HOUR
    )


def weekly_step_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all subjects by steps within each week."""
    return activity.rank_weekly_steps(Dataset(spark, data_dir).report(WEEKLY))


def sleep_stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sleep hours per subject and day, pivoted by stage for the stacked sleep chart."""
    return sleep.pivot_stage_hours(Dataset(spark, data_dir).report(SLEEP_STAGE_HOURS))


def sleep_stage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's share of a subject's recorded hours, as an indicator of sleep quality."""
    return sleep.compute_stage_shares(
        Dataset(spark, data_dir).report(SLEEP_STAGE_HOURS)
    )


def deep_rem_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of deep sleep to REM sleep per subject and day."""
    return sleep.compute_deep_to_rem_ratio(
        Dataset(spark, data_dir).report(SLEEP_STAGE_HOURS)
    )


def sleep_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nights and naps, built by merging sleep segments at most an hour apart."""
    return sleep.nights(Dataset(spark, data_dir).points())


def sleep_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each night spent asleep, excluding the awake time that the reports count as sleep."""
    return sleep.efficiency(Dataset(spark, data_dir).points())


def sleep_regularity(
    spark: SparkSession,
    data_dir: str,
    min_hours: float = sleep.MAIN_SLEEP_LENGTHS[0] / HOUR,
    max_hours: float = sleep.MAIN_SLEEP_LENGTHS[1] / HOUR,
) -> DataFrame:
    """Return each subject's mean sleep midpoint in local time and its regularity."""
    dataset = Dataset(spark, data_dir)
    return sleep.regularity(
        dataset.points(), dataset.subjects(), (min_hours * HOUR, max_hours * HOUR)
    )


def sleep_hours_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sleep hours per day and stage, deduplicated across devices."""
    return sleep.compute_non_overlapping_hours(Dataset(spark, data_dir).points())


def sleep_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's sleep stage transition counts and probabilities."""
    return sleep.compute_stage_transitions(Dataset(spark, data_dir).points())


def heart_rate_by_sleep_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean heart rate per subject, day and sleep stage."""
    return heart.aggregate_by_sleep_stage(Dataset(spark, data_dir).points())


def heart_rate_by_activity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's daily heart rate while in bed, walking and idle."""
    return heart.aggregate_by_activity_state(Dataset(spark, data_dir).points())


def heart_rate_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample heart rate from devices with different sampling rates to a common 15-minute grid."""
    return heart.resample(Dataset(spark, data_dir).points())


def heart_rate_zone_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's daily wear time and minutes per heart-rate zone, independent of sampling rate."""
    return heart.compute_zone_minutes(Dataset(spark, data_dir).points())


def resting_heart_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's daily resting heart rate and its 7-day trend, as an indicator of recovery."""
    return heart.compute_resting_trend(Dataset(spark, data_dir).points())


def resting_heart_rate_alerts(
    spark: SparkSession, data_dir: str, margin: float = heart.ALERT_MARGIN_BPM
) -> DataFrame:
    """Return the days on which resting heart rate is at least ``margin`` above the subject's recent baseline."""
    return heart.detect_resting_alerts(Dataset(spark, data_dir).points(), margin)


def daily_split_at_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily steps and sleep, prorating points that cross midnight."""
    return days.split_at_midnight(Dataset(spark, data_dir).points())


def local_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report by each subject's local date instead of the UTC date."""
    dataset = Dataset(spark, data_dir)
    return days.compute_local_daily_metrics(dataset.points(), dataset.subjects())


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's steps and heart rate by local weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return days.compute_weekly_profile(dataset.points(), dataset.subjects())
