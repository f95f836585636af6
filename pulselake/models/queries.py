"""Predefined model queries, each fitted to the exported tables or the warehouse in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.times import HOUR
from pulselake.insights.activity import MIN_SUMMARY_DURATION
from pulselake.models import anomalies, day_shapes, habits, sleep_stages, steps
from pulselake.models.unrecorded_sleep import detect_unrecorded_sleep
from pulselake.periods import to_instant
from pulselake.session import scratch_folder
from pulselake.sources.dataset import Dataset
from pulselake.warehouse.layout import DAILY

# Default train/test split: models train on earlier dates and predict from this date onward.
TRAINING_CUTOFF = date(2026, 3, 25)


def robust_resting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each subject's long-term resting heart rate trend, robust to sick days and sensor errors."""
    return habits.fit_resting_heart_rate_trends(Dataset(spark, data_dir).points())


def step_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each subject's step history into periods of stable activity to show when habits changed."""
    return habits.segment_daily_steps(Dataset(spark, data_dir).report(DAILY))


def activity_day_clusters(
    spark: SparkSession, data_dir: str, shapes_path: str | None = None
) -> DataFrame:
    """Group daily step profiles into four clusters, save the mean profiles, and assign each day to a cluster."""
    shapes_path = shapes_path or scratch_folder(spark, "day-shapes")
    return day_shapes.cluster_days(Dataset(spark, data_dir).points(), shapes_path)


def forecast_daily_steps(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each subject's predicted and actual steps for the week starting at ``cutoff``."""
    return steps.forecast(Dataset(spark, data_dir).report(DAILY), cutoff)


def predict_step_goal(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability, as of midday, that a subject reaches the step goal on each day from ``cutoff``."""
    return steps.predict_goal_probability(Dataset(spark, data_dir).points(), cutoff)


def classify_sleep_stages(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict light, deep or REM from heart rate for unstaged sleep from simpler devices and for held-out segments."""
    return sleep_stages.classify_stages(
        Dataset(spark, data_dir).points(), to_instant(cutoff)
    )


def infer_unrecorded_sleep(
    spark: SparkSession,
    data_dir: str,
    total_from_hours: float = MIN_SUMMARY_DURATION / HOUR,
) -> DataFrame:
    """Infer sleep from low heart rate and the absence of steps on nights with no synced sleep segments."""
    return detect_unrecorded_sleep(
        Dataset(spark, data_dir).points(), total_from_hours * HOUR
    )


def unusual_health_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a combined anomaly score over steps, sleep and heart rate for each subject and day."""
    return anomalies.score_daily_anomalies(Dataset(spark, data_dir).points())
