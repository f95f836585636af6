"""Step metrics: daily goal progress, streaks, and rankings across subjects.

Functions take the ``daily`` or ``weekly`` report where it is sufficient, and current ``points`` otherwise.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.daily import consecutive_days_group_id
from pulselake.functions.points import has_positive_duration, is_metric, start_date
from pulselake.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    elapsed_micros,
    micros,
    shift_timestamp,
)
from pulselake.metrics import DAILY_STEP_GOAL, STEPS
from pulselake.operators.ranking import value_band, rank_bands, rank_within_bands
from pulselake.operators.reports import daily_steps
from pulselake.operators.running import with_running_aggregates
from pulselake.operators.spans import merge_spans, resolve_overlaps
from pulselake.session import materialize

SEDENTARY_BELOW_STEPS = 5_000

# Minimum duration of a walk, and the longest pause allowed within one.
MIN_WALK, MAX_PAUSE = 10 * MINUTE, 5 * MINUTE

# In steps per minute. A lower pace is incidental movement, such as a few steps in a device's hourly bucket.
MIN_PACE = 30.0

# Points at least this long are summary totals, which do not show when the steps were taken.
MIN_SUMMARY_DURATION = 3 * HOUR

# A summary total can contain one device's walks, which in turn contain another device's per-minute points.
_MAX_NESTING_DEPTH = 2


def compute_goal_progress(daily: DataFrame, goal: int = DAILY_STEP_GOAL) -> DataFrame:
    """Return each day's steps, their uncapped ratio to ``goal``, and whether the goal was met."""
    return daily_steps(daily).withColumns(
        {"goal_ratio": F.col("steps") / goal, "met": F.col("steps") >= goal}
    )


def find_goal_reached_times(
    points: DataFrame, goal: int = DAILY_STEP_GOAL
) -> DataFrame:
    """Return the days that meet ``goal``, with the start time of the first point whose running sum reaches it."""
    step_points = points.filter(is_metric(STEPS) & F.col("value").isNotNull())
    day_keys = ["subject_id", "date"]
    return (
        with_running_aggregates(
            step_points.select("subject_id", start_date(), "start_time", "value"),
            day_keys,
            F.sum,
            {"so_far": F.col("value")},
        )
        .groupBy(*day_keys)
        .agg(
            F.sum("value").alias("steps"),
            F.min(F.when(F.col("so_far") >= goal, F.col("start_time"))).alias(
                "reached_at"
            ),
        )
        .filter(F.col("steps") >= goal)
    )


def classify_activity_levels(
    daily: DataFrame,
    sedentary_below: int = SEDENTARY_BELOW_STEPS,
    active_from: int = DAILY_STEP_GOAL,
) -> DataFrame:
    """Classify each day with step data as ``sedentary``, ``moderate`` or ``active``."""
    steps = F.col("steps")
    level = (
        F.when(steps < sedentary_below, "sedentary")
        .when(steps < active_from, "moderate")
        .when(steps >= active_from, "active")
    )
    return daily_steps(daily).withColumn("activity_level", level)


def find_goal_streaks(daily: DataFrame, goal: int = DAILY_STEP_GOAL) -> DataFrame:
    """Find streaks of consecutive days that meet ``goal``. A day without data ends a streak."""
    return (
        daily_steps(daily)
        .filter(F.col("steps") >= goal)
        .withColumn("run", consecutive_days_group_id(["subject_id"]))
        .groupBy("subject_id", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days"),
            F.sum("steps").alias("total_steps"),
        )
        .drop("run")
    )


def _split_step_intervals(step_points: DataFrame) -> DataFrame:
    """Split positive-duration points with :func:`resolve_overlaps` and prorate ``steps`` across the intervals."""
    spans = step_points.filter(has_positive_duration()).withColumn(
        "pace", F.try_divide("value", elapsed_micros())
    )
    return resolve_overlaps(spans, "pace").withColumn(
        "steps", F.col("pace") * elapsed_micros()
    )


def deduplicate_daily_steps(points: DataFrame) -> DataFrame:
    """Return daily steps both as reported and deduplicated across devices, such as a phone and a watch.

    A point that contains others, such as a daily total, contributes only its excess over their steps. For
    partial overlaps, each instant is assigned to the point that started last, and each point's steps are
    prorated by the time it retains. A point without a positive duration is treated as an instant. Zero and negative
    values come from idle or faulty devices; they are included in the reported total but excluded from deduplication.
    """
    reported = materialize(points.filter(is_metric(STEPS) & F.col("value").isNotNull()))
    end_time = F.greatest("end_time", shift_timestamp("start_time", MICROSECOND)).alias(
        "end_time"
    )
    spans = reported.filter(F.col("value") > 0).select(
        "subject_id", "start_time", end_time, "value"
    )
    net_steps = _compute_net_steps(spans, _MAX_NESTING_DEPTH).select(
        "subject_id", start_date(), "steps"
    )
    return (
        reported.select(
            "subject_id",
            start_date(),
            F.col("value").alias("reported_steps"),
            F.lit(0.0).alias("steps"),
        )
        .unionByName(net_steps, allowMissingColumns=True)
        .groupBy("subject_id", "date")
        .agg(
            F.sum("reported_steps").alias("reported_steps"),
            F.sum("steps").alias("steps"),
        )
    )


def _compute_net_steps(spans: DataFrame, max_depth: int) -> DataFrame:
    """Return each span's net ``steps``, keyed by ``start_time``. Spans nested beyond ``max_depth`` are prorated."""
    if not max_depth:
        return _split_step_intervals(spans).select(
            "subject_id", F.col("span_start").alias("start_time"), "steps"
        )
    # The running max picks the latest end, then the earliest start, so no other span contains the one it picks.
    sort_key = F.struct(
        "end_time", (-F.unix_micros("start_time")).alias("earliness"), "start_time"
    )
    with_outermost = materialize(
        with_running_aggregates(spans, ["subject_id"], F.max, {"outermost": sort_key})
    )
    is_nested = F.col("outermost.start_time") < F.col("start_time")
    outer_steps = _compute_net_steps(with_outermost.filter(~is_nested), 0)
    nested_steps = materialize(
        _compute_net_steps(
            with_outermost.filter(is_nested).select(*spans.columns), max_depth - 1
        )
    )
    span_keys = ["subject_id", "start_time"]
    deductions = nested_steps.join(with_outermost, span_keys).select(
        "subject_id", "outermost.start_time", -F.col("steps")
    )
    excess_steps = F.greatest(F.sum("steps"), F.lit(0.0)).alias("steps")
    return (
        outer_steps.union(deductions)
        .groupBy(*span_keys)
        .agg(excess_steps)
        .union(nested_steps)
    )


def detect_walks(
    points: DataFrame,
    min_pace: float = MIN_PACE,
    min_summary_duration: timedelta = MIN_SUMMARY_DURATION,
) -> DataFrame:
    """Sessionize each subject's step points into sustained walks, with deduplicated steps and pace.

    Only points with at least ``min_pace`` steps per minute and shorter than ``min_summary_duration`` are used.
    """
    meets_min_pace = (F.col("value") > 0) & (
        F.col("value") * micros(MINUTE) >= min_pace * elapsed_micros()
    )
    walk_points = points.filter(
        is_metric(STEPS)
        & meets_min_pace
        & (elapsed_micros() < micros(min_summary_duration))
    )
    return (
        merge_spans(_split_step_intervals(walk_points), MAX_PAUSE, ["steps"])
        .filter(elapsed_micros() >= micros(MIN_WALK))
        .select(
            "subject_id",
            F.col("start_time").alias("walk_start"),
            F.col("end_time").alias("walk_end"),
            "steps",
            (F.col("steps") * micros(MINUTE) / elapsed_micros()).alias(
                "steps_per_minute"
            ),
        )
    )


def rank_weekly_steps(weekly: DataFrame) -> DataFrame:
    """Compute each subject's exact rank by steps within each week. Ties share a rank.

    Each week contains every subject, so ranking is done per value band to avoid sorting it in a single task.
    """
    week_keys = ["week_start"]
    # Materialize because the totals are a join key below, and a sum of doubles may round differently if recomputed.
    totals = materialize(
        weekly.filter(is_metric(STEPS))
        .select("subject_id", "week_start", F.col("metric_value").alias("steps"))
        .filter(F.col("steps").isNotNull())
    )
    banded = totals.withColumn("band", value_band(F.col("steps")))
    ranking = rank_within_bands(
        banded, rank_bands(banded, week_keys), week_keys, "steps"
    )
    return totals.join(ranking, [*week_keys, "steps"]).select(
        *totals.columns,
        (F.col("total") - F.col("through") + 1).alias("place"),
        (F.col("through") / F.col("total")).alias("share_at_or_below"),
    )
