"""Multivariate anomaly detection on each subject's daily steps, sleep and heart rate."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.numbers import clamp, argmax_key
from pulselake.functions.points import is_metric, start_date
from pulselake.functions.times import DAY, HOUR, elapsed_micros, micros, utc_date
from pulselake.insights.heart import (
    aggregate_by_activity_state,
    aggregate_by_sleep_stage,
)
from pulselake.insights.sleep import nights
from pulselake.metrics import (
    HEART_RATE,
    SLEEP,
    SLEEPING_BPM_RANGE,
    STEPS,
    WAKING_BPM_RANGE,
)
from pulselake.session import materialize

# Features compared with the subject's baseline, each with a standard deviation floor for low-variance subjects.
# Steps are compared on a log scale, so half the baseline is as anomalous as double.
_MIN_SPREAD = {"steps": 0.1, "sleep_hours": 0.25, "resting_bpm": 1.5, "waking_bpm": 2.5}

# Metrics in the daily score. Heart rate combines the resting and waking rates, or uses whichever is available.
_SCORED_METRICS = ("steps", "sleep_hours", "heart_rate")

# Converts a median absolute deviation to a standard deviation, assuming normally distributed data.
_MAD_TO_SIGMA = 1.4826

# A variance estimated from n days is uncertain, so it is inflated by a factor of 1 + this / (n - 1).
_SHORT_HISTORY_WIDENING = 3.0

# Standard deviation of individual samples around the daily mean, which makes a mean of few samples less reliable.
_HEART_RATE_NOISE_BPM = {"resting": 3.0, "waking": 10.0}

# Correlations are shrunk toward zero by this fraction to keep the correlation matrix invertible.
_CORRELATION_SHRINKAGE = 0.1

ANOMALY_THRESHOLD = 3.0

_SUBJECT_DAY_KEY = ["subject_id", "date"]


def score_daily_anomalies(
    points: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every day on which a subject has data against that subject's baseline.

    Each feature gets a ``_z`` column: its deviation from the subject's median in robust standard deviations.
    These are combined into a Mahalanobis distance, so deviations that go against the usual correlations
    weigh more. ``score`` is approximately standard normal regardless of how many metrics (``figures``) the day
    has, and ``main_factor`` names the feature with the largest absolute z-score. Sparse data lowers the score.
    If there is nothing to compare, the score is null and ``unscored_because`` gives the reason.
    """
    z_scores = materialize(_add_z_scores(_compute_daily_features(materialize(points))))
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    num_metrics = F.nullif("figures", F.lit(0))
    variance = 2 / (9 * num_metrics)
    score = (
        F.cbrt(_squared_mahalanobis_distance(z_scores) / num_metrics) - 1 + variance
    ) / F.sqrt(variance)
    main_factor = argmax_key({name: F.abs(f"{name}_z") for name in _MIN_SPREAD})
    reason = F.when(F.coalesce(*_MIN_SPREAD).isNull(), "no_usable_figure").otherwise(
        "no_other_day"
    )
    return z_scores.withColumn("score", score).withColumns(
        {
            "main_factor": F.when(num_metrics.isNotNull(), main_factor),
            "is_unusual": F.col("score") >= threshold,
            "unscored_because": F.when(num_metrics.isNull(), reason),
        }
    )


def _compute_daily_features(points: DataFrame) -> DataFrame:
    """Compute daily steps, sleep duration for the night ending that day, and resting and waking heart rate."""
    steps = F.sum(F.when(is_metric(STEPS), F.col("value")))
    daily = points.groupBy("subject_id", start_date()).agg(steps.alias("steps"))
    for features in (
        _compute_sleep_hours(points),
        _compute_resting_heart_rate(points),
        _compute_waking_heart_rate(points),
    ):
        daily = daily.join(features, _SUBJECT_DAY_KEY, "left")
    return daily


def _compute_sleep_hours(points: DataFrame) -> DataFrame:
    """Compute sleep hours for the night ending on each day, whatever its length, summing fragmented sleep.

    Night is the half of the day in which the subject usually sleeps. Sleep in the other half is treated as a nap
    and excluded, since it says nothing about an unrecorded night.
    """
    duration = elapsed_micros("night_start", "night_end")
    subject_window = Window.partitionBy("subject_id")
    midpoint = (F.unix_micros("night_start") + duration / 2) / micros(DAY)
    circular_mean = (
        F.atan2(
            *(
                F.sum(trig_fn(math.tau * midpoint)).over(subject_window)
                for trig_fn in (F.sin, F.cos)
            )
        )
        / math.tau
    )
    night_index = F.rint("days")
    return (
        nights(points)
        .withColumn("days", midpoint - circular_mean)
        .filter(
            (F.abs(F.col("days") - night_index) <= 1 / 4)
            | (duration >= micros(DAY / 2))
        )
        .groupBy("subject_id", night_index)
        .agg(
            utc_date(F.max("night_end")).alias("date"),
            (F.sum(duration) / micros(HOUR)).alias("hours"),
        )
        .groupBy(*_SUBJECT_DAY_KEY)
        .agg(F.max("hours").alias("sleep_hours"))
    )


def _compute_resting_heart_rate(points: DataFrame) -> DataFrame:
    """Compute the daily mean heart rate during sleep, adjusted for the subject's typical offset in each stage.

    A low percentile over the whole day is unsuitable: without a recorded night, it measures waking heart rate.
    """
    by_stage = aggregate_by_sleep_stage(
        points.filter(is_metric(SLEEP) | F.col("value").between(*SLEEPING_BPM_RANGE))
    )
    subject_median = F.median("avg_bpm").over(Window.partitionBy("subject_id"))
    stage_median = F.median("avg_bpm").over(
        Window.partitionBy("subject_id", "sleep_stage")
    )
    weighted_mean = F.sum(F.col("bpm") * F.col("samples")) / F.sum("samples")
    return (
        by_stage.withColumn("bpm", F.col("avg_bpm") + subject_median - stage_median)
        .groupBy(*_SUBJECT_DAY_KEY)
        .agg(
            weighted_mean.alias("resting_bpm"), F.sum("samples").alias("resting_pulses")
        )
    )


def _compute_waking_heart_rate(points: DataFrame) -> DataFrame:
    """Compute the daily mean heart rate, excluding recorded sleep and walks."""
    states = aggregate_by_activity_state(
        points.filter(
            ~is_metric(HEART_RATE) | F.col("value").between(*WAKING_BPM_RANGE)
        )
    )
    idle = states.filter(F.col("activity_state") == "idle")
    return idle.select(
        *_SUBJECT_DAY_KEY,
        F.col("avg_bpm").alias("waking_bpm"),
        F.col("samples").alias("waking_pulses"),
    )


def _add_z_scores(daily: DataFrame) -> DataFrame:
    """Add a ``_z`` score for each feature the subject has on multiple days, and ``figures``, the scored metric count."""
    subject_window = Window.partitionBy("subject_id")
    features = {name: F.col(name) for name in _MIN_SPREAD} | {
        "steps": F.signum("steps") * F.log1p(F.abs("steps"))
    }
    sampling_variance = {
        f"{kind}_bpm": bpm**2 / F.col(f"{kind}_pulses")
        for kind, bpm in _HEART_RATE_NOISE_BPM.items()
    }
    resting_z = F.col("resting_bpm_z")
    waking_z = F.col("waking_bpm_z")

    def standardize(name: str) -> Column:
        deviation = F.col(f"{name}_z")
        robust_std = F.greatest(
            _MAD_TO_SIGMA * F.median(F.abs(deviation)).over(subject_window),
            F.lit(_MIN_SPREAD[name]),
        )
        inflation = 1 + F.try_divide(
            F.lit(_SHORT_HISTORY_WIDENING), F.count(deviation).over(subject_window) - 1
        )
        return deviation / F.sqrt(
            inflation
            * F.greatest(robust_std**2, sampling_variance.get(name, F.lit(0.0)))
        )

    return (
        daily.withColumns(
            {
                f"{name}_z": value - F.median(value).over(subject_window)
                for name, value in features.items()
            }
        )
        .withColumns({f"{name}_z": standardize(name) for name in _MIN_SPREAD})
        .withColumn(
            "heart_rate_z",
            F.coalesce((resting_z + waking_z) / math.sqrt(2), resting_z, waking_z),
        )
        .withColumn(
            "figures",
            sum(F.col(f"{name}_z").isNotNull().cast("int") for name in _SCORED_METRICS),
        )
    )


def _squared_mahalanobis_distance(z_scores: DataFrame) -> Column:
    """Return the squared Mahalanobis distance over a day's available metrics, pooling correlations across subjects."""
    columns = [F.col(f"{name}_z") for name in _SCORED_METRICS]
    clipped = [F.coalesce(clamp(column, -3, 3), F.lit(0.0)) for column in columns]
    correlations = z_scores.agg(
        *(
            F.try_divide(F.sum(a * b), F.sqrt(F.sum(a * a) * F.sum(b * b)))
            for a, b in combinations(clipped, 2)
        )
    ).first()
    # A missing metric drops out of the formula when both its z-score and its correlations are zero.
    xy, xz, yz = (
        F.when(
            (a + b).isNotNull(), (1 - _CORRELATION_SHRINKAGE) * (correlation or 0.0)
        ).otherwise(0.0)
        for (a, b), correlation in zip(combinations(columns, 2), correlations)
    )
    x, y, z = (F.coalesce(column, F.lit(0.0)) for column in columns)
    squared_terms = (1 - yz**2) * x**2 + (1 - xz**2) * y**2 + (1 - xy**2) * z**2
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    return (squared_terms + 2 * cross_terms) / (
        1 + 2 * xy * xz * yz - xy**2 - xz**2 - yz**2
    )
