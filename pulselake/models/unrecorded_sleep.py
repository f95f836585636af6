"""Infer sleep for nights with no synced sleep segment. Inferred sleep never contains a walk.

With heart rate data, sleep is a run of 15-minute buckets well below the subject's waking baseline.
Without it (the band is charging, or there is only a phone), sleep is placed in the gap between the last
activity before the night and the first after it. The subject's quiet hours determine which gaps are nights.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.daily import centered_days_window
from pulselake.functions.points import is_metric, is_valid_heart_rate, start_date
from pulselake.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    elapsed_micros,
    micros,
    shift_timestamp,
    slot,
    time_bucket_start,
    utc_date,
    integer_divide,
)
from pulselake.insights.activity import MIN_SUMMARY_DURATION
from pulselake.insights.heart import resample
from pulselake.insights.sleep import nights
from pulselake.metrics import STEPS
from pulselake.session import materialize

QUARTER_HOUR = 15 * MINUTE
MIN_SLEEP = 3 * HOUR
QUIET_HOURS = 7 * HOUR + 30 * MINUTE

# A point or 15-minute bucket with more steps than this counts as a walk. A trip to the bathroom takes fewer.
MAX_SLEEPING_STEPS = 60

_QUARTERS_PER_DAY = DAY // QUARTER_HOUR
_QUIET_QUARTERS = QUIET_HOURS // QUARTER_HOUR

_MAX_INTERRUPTION = 45 * MINUTE
_MIN_RESTFUL_SHARE = 0.7

# Heart rate drops by about 20% during sleep, and by much less while sitting.
_MAX_SLEEPING_HEART_RATE_RATIO = 0.87

# People are sedentary for hours around sleep, so this fraction of a gap outside the quiet hours counts as awake.
_AWAKE_SHARE = 0.85

_QUARTER_KEY = ["subject_id", "quarter"]


def detect_unrecorded_sleep(
    points: DataFrame, min_summary_duration: timedelta = MIN_SUMMARY_DURATION
) -> DataFrame:
    """Return likely sleep periods of at least three hours that do not overlap recorded sleep.

    ``evidence`` is ``heart_rate``, with ``avg_bpm``, or the weaker ``steps``. For ``steps``, ``last_active`` and
    ``next_active`` bound the activity gap, and ``habit_days`` counts the days with walks used to estimate the
    quiet hours. Step points lasting ``min_summary_duration`` or longer are ignored, because such summaries
    do not show when the subject was active.
    """
    buckets_df = _bucket_steps(points, min_summary_duration).join(
        _bucket_heart_rate(points), _QUARTER_KEY, "full"
    )
    buckets_df = materialize(buckets_df.fillna({"steps": 0.0}))
    recorded_df = nights(points).withColumnsRenamed(
        {"night_start": "start_time", "night_end": "end_time"}
    )
    restful_df = _find_restful_spans(buckets_df)
    inactive_df = _exclude_overlapping(
        _infer_sleep_from_inactivity(buckets_df), restful_df
    )
    return _exclude_overlapping(
        restful_df.unionByName(inactive_df, allowMissingColumns=True), recorded_df
    ).select(
        "subject_id",
        F.col("start_time").alias("sleep_start"),
        F.col("end_time").alias("sleep_end"),
        (elapsed_micros() / micros(HOUR)).alias("hours"),
        F.when(F.col("avg_bpm").isNotNull(), "heart_rate")
        .otherwise("steps")
        .alias("evidence"),
        "avg_bpm",
        "last_active",
        "next_active",
        "habit_days",
    )


def _is_walk() -> Column:
    return F.col("steps") > MAX_SLEEPING_STEPS


def _bucket_steps(points: DataFrame, min_summary_duration: timedelta) -> DataFrame:
    """Aggregate step counts and time bounds per 15-minute bucket. A point counts fully in each bucket it overlaps."""
    end = F.greatest("end_time", shift_timestamp("start_time", MICROSECOND))
    bucket_ids = F.sequence(
        slot("start_time", QUARTER_HOUR),
        slot(shift_timestamp(end, -MICROSECOND), QUARTER_HOUR),
    )
    return (
        points.filter(
            is_metric(STEPS)
            & (F.col("value") > 0)
            & (elapsed_micros(end=end) < micros(min_summary_duration))
        )
        .withColumn("quarter", F.explode(bucket_ids))
        .groupBy(*_QUARTER_KEY)
        .agg(
            F.sum("value").alias("steps"),
            F.min("start_time").alias("first_step"),
            F.max(end).alias("last_step"),
        )
    )


def _bucket_heart_rate(points: DataFrame) -> DataFrame:
    """Resample ``bpm`` to 15-minute buckets and flag ``restful`` ones against the subject's 7-day waking baseline."""
    baseline_df = (
        points.filter(is_valid_heart_rate())
        .groupBy("subject_id", start_date())
        .agg(F.percentile_approx("value", 0.7, 200).alias("waking"))
        .withColumn(
            "waking",
            F.percentile("waking", 0.5).over(centered_days_window(["subject_id"], 3)),
        )
    )
    return (
        resample(points, QUARTER_HOUR)
        .withColumn("date", utc_date("grid_time"))
        .join(baseline_df, ["subject_id", "date"])
        .withColumn(
            "restful", F.col("bpm") <= _MAX_SLEEPING_HEART_RATE_RATIO * F.col("waking")
        )
        .select(
            "subject_id",
            slot("grid_time", QUARTER_HOUR).alias("quarter"),
            "bpm",
            "restful",
        )
    )


def _find_restful_spans(buckets_df: DataFrame) -> DataFrame:
    """Sessionize restful buckets into spans, bridging short interruptions that contain no walk."""
    time_window = Window.partitionBy("subject_id").orderBy("quarter")
    bucket = F.col("quarter")
    is_after_break = (
        bucket - F.lag(bucket).over(time_window) - 1 > _MAX_INTERRUPTION // QUARTER_HOUR
    )
    return (
        buckets_df.withColumn("walks_so_far", F.count_if(_is_walk()).over(time_window))
        .filter(F.col("restful") & ~_is_walk())
        .withColumn("is_after_break", is_after_break)
        .withColumn("breaks_so_far", F.count_if("is_after_break").over(time_window))
        .groupBy("subject_id", "walks_so_far", "breaks_so_far")
        .agg(
            time_bucket_start(F.min(bucket), QUARTER_HOUR).alias("start_time"),
            time_bucket_start(F.max(bucket) + 1, QUARTER_HOUR).alias("end_time"),
            F.avg("bpm").alias("avg_bpm"),
            (F.count("*") / (F.max(bucket) + 1 - F.min(bucket))).alias("restful_share"),
        )
        .filter(
            (elapsed_micros() >= micros(MIN_SLEEP))
            & (F.col("restful_share") >= _MIN_RESTFUL_SHARE)
        )
        .select("subject_id", "start_time", "end_time", "avg_bpm")
    )


def _infer_sleep_from_inactivity(buckets_df: DataFrame) -> DataFrame:
    """Infer sleep from activity gaps that cover at least ``MIN_SLEEP`` of the quiet hours.

    Activity is a walk, a waking heart rate, or any step outside the quiet hours. Gaps longer than a day
    are treated as missing data.
    """
    bucket = F.col("quarter")
    bedtime = F.col("bedtime")
    is_daytime = F.pmod(bucket - bedtime, _QUARTERS_PER_DAY) >= _QUIET_QUARTERS
    is_awake = ~F.col("restful")
    active_from = F.least(
        "first_step", F.when(is_awake, time_bucket_start(bucket, QUARTER_HOUR))
    )
    active_until = F.greatest(
        "last_step", F.when(is_awake, time_bucket_start(bucket + 1, QUARTER_HOUR))
    )
    preceding_window = (
        Window.partitionBy("subject_id")
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = (
        buckets_df.join(_estimate_quiet_hours(buckets_df), "subject_id")
        .filter(_is_walk() | is_awake | (is_daytime & (F.col("steps") > 0)))
        .withColumns(
            {
                "last_active": F.max(active_until).over(preceding_window),
                "next_active": active_from,
            }
        )
    )

    gap_start = F.unix_micros("last_active")
    gap_end = F.unix_micros("next_active")
    shifted_midpoint = (
        gap_start
        + integer_divide(gap_end - gap_start, 2)
        + micros((DAY - QUIET_HOURS) / 2)
    )
    quiet_start = shifted_midpoint - F.pmod(
        shifted_midpoint - bedtime * micros(QUARTER_HOUR), micros(DAY)
    )
    evening_gap = F.greatest(quiet_start - gap_start, F.lit(0))
    morning_gap = F.greatest(gap_end - quiet_start - micros(QUIET_HOURS), F.lit(0))
    is_night = (gap_end - gap_start <= micros(DAY)) & (
        gap_end - gap_start - evening_gap - morning_gap >= micros(MIN_SLEEP)
    )
    return gaps_df.filter(is_night).select(
        "subject_id",
        F.timestamp_micros(gap_start + F.floor(_AWAKE_SHARE * evening_gap)).alias(
            "start_time"
        ),
        F.timestamp_micros(gap_end - F.floor(_AWAKE_SHARE * morning_gap)).alias(
            "end_time"
        ),
        "last_active",
        "next_active",
        "habit_days",
    )


def _estimate_quiet_hours(buckets_df: DataFrame) -> DataFrame:
    """Estimate ``bedtime``, the time-of-day bucket in which each subject's quiet hours start.

    Selects the candidate that leaves the most walks outside the quiet hours. ``habit_days`` counts days with walks.
    """
    walks_df = buckets_df.filter(_is_walk())
    habit_days = F.count_distinct(F.floor(F.col("quarter") / _QUARTERS_PER_DAY)).alias(
        "habit_days"
    )
    daytime_offsets = F.sequence(F.lit(_QUIET_QUARTERS), F.lit(_QUARTERS_PER_DAY - 1))
    return (
        walks_df.groupBy(
            "subject_id", F.pmod("quarter", _QUARTERS_PER_DAY).alias("time_of_day")
        )
        .count()
        .withColumn("after_bedtime", F.explode(daytime_offsets))
        .withColumn(
            "bedtime",
            F.pmod(F.col("time_of_day") - F.col("after_bedtime"), _QUARTERS_PER_DAY),
        )
        .groupBy("subject_id", "bedtime")
        .agg(F.sum("count").alias("votes"))
        .groupBy("subject_id")
        .agg(F.max_by("bedtime", F.struct("votes", "bedtime")).alias("bedtime"))
        .join(walks_df.groupBy("subject_id").agg(habit_days), "subject_id")
    )


def _exclude_overlapping(spans_df: DataFrame, exclusions_df: DataFrame) -> DataFrame:
    """Drop spans that overlap ``exclusions_df``. Each input is disjoint, so a subject has few rows per day."""
    time_window = Window.partitionBy("subject_id").orderBy("start_time")
    max_prior_end = F.max("end_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (max_prior_end > F.col("start_time")) | (
        F.lead("start_time").over(time_window) < F.col("end_time")
    )
    return (
        spans_df.withColumn("is_own", F.lit(True))
        .unionByName(
            exclusions_df.select("subject_id", "start_time", "end_time"),
            allowMissingColumns=True,
        )
        .withColumn("overlaps", has_overlap.eqNullSafe(True))
        .filter(F.col("is_own") & ~F.col("overlaps"))
        .select(*spans_df.columns)
    )
