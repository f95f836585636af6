"""Sleep metrics: stage breakdowns, sleep sessions, and durations with overlaps deduplicated.

Functions take the sleep-stage report, ``stage_hours``, where it is sufficient, and current ``points`` otherwise.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.points import is_sleep_segment, stage_minutes, stage_or_unknown
from pulselake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    elapsed_micros,
    micros,
    utc_date,
    integer_divide,
)
from pulselake.insights.days import with_local_time
from pulselake.metrics import SLEEP_STAGES, UNKNOWN_STAGE
from pulselake.operators.running import with_previous
from pulselake.operators.spans import merge_spans, resolve_overlaps

# A longer gap between segments starts a new sleep session.
NIGHT_GAP = HOUR

# Shorter sessions are naps; longer ones come from a tracker that was left running.
MAIN_SLEEP_LENGTHS = (3 * HOUR, 16 * HOUR)

ASLEEP_STAGES = ("sleep", "light", "deep", "rem")
AWAKE_STAGES = ("awake", "out_of_bed")

# Maximum gap or overlap between consecutive segments that still counts as a transition.
TRANSITION_TOLERANCE = MINUTE


def pivot_stage_hours(stage_hours: DataFrame) -> DataFrame:
    """Pivot hours into one column per stage for each subject and day. Missing stages are zero."""
    hours_by_stage = {
        f"{stage}_hours": F.when(
            F.col("sleep_stage") == stage, F.col("duration_hours")
        ).otherwise(0.0)
        for stage in (*SLEEP_STAGES.values(), UNKNOWN_STAGE)
    }
    by_day = _fill_stage_nulls(stage_hours).groupBy("subject_id", "date")
    return by_day.agg(
        *(F.sum(expr).alias(name) for name, expr in hours_by_stage.items())
    )


def compute_deep_to_rem_ratio(stage_hours: DataFrame) -> DataFrame:
    """Return deep and REM sleep hours and their ratio per subject and day. The ratio is null without REM sleep."""
    return pivot_stage_hours(stage_hours).select(
        "subject_id",
        "date",
        "deep_hours",
        "rem_hours",
        F.try_divide("deep_hours", "rem_hours").alias("ratio"),
    )


def compute_stage_shares(stage_hours: DataFrame) -> DataFrame:
    """Compute all-time hours per subject and stage, and their share of the subject's recorded sleep."""
    # The report's hours represent whole minutes. Sum them as minutes so negative-duration segments cancel to exactly zero.
    minutes = F.sum(F.rint(60 * F.col("duration_hours")))
    total_minutes = F.sum("minutes").over(Window.partitionBy("subject_id"))
    return (
        _fill_stage_nulls(stage_hours)
        .groupBy("subject_id", "sleep_stage")
        .agg(minutes.alias("minutes"))
        .withColumns(
            {
                "hours": F.col("minutes") / 60,
                "share": F.try_divide("minutes", total_minutes),
            }
        )
        .drop("minutes")
    )


def _fill_stage_nulls(stage_hours: DataFrame) -> DataFrame:
    return stage_hours.fillna({"sleep_stage": UNKNOWN_STAGE, "duration_hours": 0.0})


def nights(points: DataFrame, max_gap: timedelta = NIGHT_GAP) -> DataFrame:
    """Sessionize sleep segments into nights and naps. Sessions can cross midnight and have any duration."""
    measures = {
        "segments": F.lit(1),
        "awakenings": (stage_or_unknown() == "awake").cast("int"),
        "deep_minutes": stage_minutes("deep"),
        "rem_minutes": stage_minutes("rem"),
    }
    return merge_spans(
        points.filter(is_sleep_segment()).withColumns(measures), max_gap, list(measures)
    ).select(
        "subject_id",
        F.col("start_time").alias("night_start"),
        F.col("end_time").alias("night_end"),
        "segments",
        "awakenings",
        (F.col("deep_minutes") / 60).alias("deep_hours"),
        (F.col("rem_minutes") / 60).alias("rem_hours"),
    )


def regularity(
    points: DataFrame,
    subjects: DataFrame,
    duration_bounds: tuple[timedelta, timedelta] = MAIN_SLEEP_LENGTHS,
) -> DataFrame:
    """Compute each subject's mean sleep midpoint as a local hour, and how consistent it is.

    Times of day are averaged with a circular mean, so 23:00 and 01:00 average to midnight rather than noon.
    ``regularity`` is the mean resultant length: 1 for identical midpoints and near 0 for uniformly spread ones.
    Only :func:`nights` within ``duration_bounds`` are included, so that naps do not lower the score.
    """
    duration = elapsed_micros("night_start", "night_end")
    midpoint = F.timestamp_micros(
        F.unix_micros("night_start") + integer_divide(duration, 2)
    )
    angle = math.tau * F.pmod(F.unix_micros("local_time"), micros(DAY)) / micros(DAY)
    mean_sin = F.avg(F.sin(angle))
    mean_cos = F.avg(F.cos(angle))
    main_nights = nights(points).filter(duration.between(*map(micros, duration_bounds)))
    return (
        with_local_time(main_nights.withColumn("start_time", midpoint), subjects)
        .groupBy("subject_id", "zone_used")
        .agg(
            F.count("*").alias("nights"),
            F.avg(duration / micros(HOUR)).alias("mean_hours"),
            F.pmod(24 * F.atan2(mean_sin, mean_cos) / math.tau, 24).alias(
                "midpoint_hour"
            ),
            F.hypot(mean_sin, mean_cos).alias("regularity"),
        )
    )


def _split_stage_intervals(points: DataFrame) -> DataFrame:
    return resolve_overlaps(
        points.filter(is_sleep_segment()).withColumn("sleep_stage", stage_or_unknown()),
        "sleep_stage",
    )


def compute_non_overlapping_hours(points: DataFrame) -> DataFrame:
    """Compute exact hours per subject, day and stage, assigning overlaps to the segment that started last."""
    return (
        _split_stage_intervals(points)
        .groupBy("subject_id", utc_date("span_start").alias("date"), "sleep_stage")
        .agg((F.sum(elapsed_micros()) / micros(HOUR)).alias("hours"))
    )


def efficiency(points: DataFrame) -> DataFrame:
    """Compute hours asleep, hours awake and the share of time asleep for each session in :func:`nights`.

    The reports count awake time as sleep and double-count overlaps. Here overlaps are assigned to the
    segment that started last. Gaps and unknown stages count toward the night's duration but toward neither total.
    """
    durations = {
        name: F.when(F.col("sleep_stage").isin(*stages), elapsed_micros()).otherwise(0)
        for name, stages in (("asleep", ASLEEP_STAGES), ("awake", AWAKE_STAGES))
    }
    return merge_spans(
        _split_stage_intervals(points).withColumns(durations),
        NIGHT_GAP,
        list(durations),
    ).select(
        "subject_id",
        F.col("start_time").alias("night_start"),
        F.col("end_time").alias("night_end"),
        *((F.col(name) / micros(HOUR)).alias(f"{name}_hours") for name in durations),
        (F.col("asleep") / elapsed_micros()).alias("efficiency"),
    )


def compute_stage_transitions(
    points: DataFrame, tolerance: timedelta = TRANSITION_TOLERANCE
) -> DataFrame:
    """Compute the count and probability of each direct sleep stage transition per subject."""
    segments = points.filter(is_sleep_segment()).select(
        "subject_id", "start_time", "end_time", stage_or_unknown()
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("subject_id", "from_stage")
    )
    return (
        with_previous(segments, ["subject_id"], ["end_time", "sleep_stage"])
        .filter(
            F.abs(elapsed_micros("previous.end_time", "start_time"))
            <= micros(tolerance)
        )
        .groupBy(
            "subject_id",
            F.col("previous.sleep_stage").alias("from_stage"),
            F.col("sleep_stage").alias("to_stage"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / total_outgoing)
    )
