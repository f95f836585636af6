"""Heart rate metrics: resting rate, aggregates by sleep stage and activity state, and resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.daily import days_before, trailing_days_window
from pulselake.functions.points import (
    has_positive_duration,
    is_metric,
    is_valid_heart_rate,
    is_sleep_segment,
    sleep_stage,
    start_date,
)
from pulselake.functions.times import (
    MINUTE,
    dates_in_interval,
    elapsed_micros,
    micros,
    utc_midnight,
    slot,
    time_bucket_start,
    utc_date,
)
from pulselake.metrics import HEART_RATE, STEPS
from pulselake.operators.ranking import (
    brackets_percentile,
    contains_rank,
    percentile,
    rank_values_banded,
)
from pulselake.operators.running import with_running_aggregates, with_previous
from pulselake.operators.slices import SLICE_WIDTH
from pulselake.operators.spans import match_covering_span

GRID_STEP = 15 * MINUTE

# Wide enough to interpolate between hourly samples, allowing for some jitter.
MAX_INTERPOLATED_GAP = 65 * MINUTE

# Heart-rate zones in ascending order, mapped to their inclusive lower bounds in beats per minute.
HEART_RATE_ZONES = {"resting": 0, "light": 70, "moderate": 100, "vigorous": 130}

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
ALERT_MARGIN_BPM = 5.0


def aggregate_by_sleep_stage(points: DataFrame) -> DataFrame:
    """Compute mean heart rate per subject, day and sleep stage, using the sleep segment's start date."""
    samples = points.filter(is_metric(HEART_RATE) & F.col("value").isNotNull())
    segments = points.filter(is_sleep_segment()).withColumn(
        "sleep_stage", sleep_stage()
    )
    return (
        match_covering_span(
            samples.select("subject_id", "start_time", "value"), segments, "sleep_stage"
        )
        .groupBy("subject_id", utc_date("span_start").alias("date"), "sleep_stage")
        .agg(F.avg("value").alias("avg_bpm"), F.count("*").alias("samples"))
    )


def aggregate_by_activity_state(points: DataFrame) -> DataFrame:
    """Aggregate daily heart rate by activity state, in order of precedence: ``in_bed``, ``walking``, ``idle``.

    A sample falls within a span if and only if a span that has already started ends after it, so a running
    maximum of end times replaces a range join.
    """
    is_walk = is_metric(STEPS) & (F.col("value") > 0) & has_positive_duration()
    events = points.filter(
        is_valid_heart_rate() | is_sleep_segment() | is_walk
    ).withColumn("bpm", F.when(is_valid_heart_rate(), F.col("value")))
    state_end_times = {
        "in_bed_until": F.when(is_sleep_segment(), F.col("end_time")),
        "walking_until": F.when(is_walk, F.col("end_time")),
    }
    state = (
        F.when(F.col("start_time") < F.col("in_bed_until"), "in_bed")
        .when(F.col("start_time") < F.col("walking_until"), "walking")
        .otherwise("idle")
    )
    return (
        with_running_aggregates(
            events,
            ["subject_id"],
            F.max,
            state_end_times,
            ties=[F.asc_nulls_first("bpm")],
        )
        .filter(F.col("bpm").isNotNull())
        .groupBy("subject_id", start_date(), state.alias("activity_state"))
        .agg(
            F.count("*").alias("samples"),
            F.avg("bpm").alias("avg_bpm"),
            F.max("bpm").alias("max_bpm"),
        )
    )


def resample(
    points: DataFrame,
    step: timedelta = GRID_STEP,
    max_gap: timedelta = MAX_INTERPOLATED_GAP,
) -> DataFrame:
    """Resample heart rate to multiples of ``step``, interpolating linearly across gaps of up to ``max_gap``.

    Only the first and last sample in each time bucket matter, so high-frequency data is pre-aggregated to
    those. Each time slice then gets a copy of the few preceding buckets in which a gap could start.
    """
    buckets_per_slice = max(SLICE_WIDTH // step, 1)
    buckets_per_gap = -(-max_gap // step)
    sample = F.struct("start_time", "value")
    bucket = F.col("cell")
    source_slice = F.floor(bucket / buckets_per_slice)
    buckets = (
        points.filter(is_valid_heart_rate())
        .groupBy("subject_id", slot("start_time", step).alias("cell"))
        .agg(F.min(sample).alias("after"), F.max(sample).alias("last"))
        .withColumn(
            "slice",
            F.explode(
                F.sequence(
                    source_slice,
                    F.floor((bucket + buckets_per_gap) / buckets_per_slice),
                )
            ),
        )
        .withColumn(
            "before",
            F.lag("last").over(
                Window.partitionBy("subject_id", "slice").orderBy("cell")
            ),
        )
        .filter(F.col("slice") == source_slice)
    )
    gap = elapsed_micros("before.start_time", "after.start_time")
    can_interpolate = gap <= micros(max_gap)
    is_measured = F.col("grid_time") == F.col("after.start_time")
    first_grid_index = F.when(
        can_interpolate, slot("before.start_time", step) + 1
    ).otherwise(bucket)
    gap_fraction = elapsed_micros("before.start_time", "grid_time") / gap
    interpolated_bpm = F.col("before.value") + gap_fraction * (
        F.col("after.value") - F.col("before.value")
    )
    return (
        buckets.withColumn("tick", F.explode(F.sequence(first_grid_index, bucket)))
        .withColumn("grid_time", time_bucket_start(F.col("tick"), step))
        .filter(is_measured | can_interpolate)
        .select(
            "subject_id",
            "grid_time",
            F.when(is_measured, F.col("after.value"))
            .otherwise(interpolated_bpm)
            .alias("bpm"),
            (~is_measured).alias("interpolated"),
        )
    )


def compute_zone_minutes(
    points: DataFrame,
    zones: Mapping[str, float] = HEART_RATE_ZONES,
    max_gap: timedelta = MAX_INTERPOLATED_GAP,
) -> DataFrame:
    """Compute the minutes in each of ``zones`` and the time-weighted mean heart rate per subject and day.

    Each reading is carried forward to the next, unless the gap exceeds ``max_gap`` (the device is assumed off).
    Unlike in the daily report, a watch that samples faster during exercise therefore does not inflate the mean.
    A reading carried across midnight is split between the two days.
    """
    interval_cols = "previous.start_time", "start_time"
    micros_on_date = elapsed_micros(
        F.greatest(interval_cols[0], utc_midnight("date")),
        F.least(interval_cols[1], utc_midnight(F.date_add("date", 1))),
    )
    bpm = F.col("previous.value")
    minutes = micros_on_date / micros(MINUTE)
    bounds = zip(zones.values(), [*list(zones.values())[1:], math.inf])
    zone_minutes = (
        F.when((bpm >= low) & (bpm < high), minutes).otherwise(0.0)
        for low, high in bounds
    )
    return (
        with_previous(points.filter(is_valid_heart_rate()), ["subject_id"], ["value"])
        .filter(elapsed_micros(*interval_cols) <= micros(max_gap))
        .withColumn("date", F.explode(dates_in_interval(*interval_cols)))
        .groupBy("subject_id", "date")
        .agg(
            F.sum(minutes).alias("worn_minutes"),
            (F.sum(bpm * minutes) / F.sum(minutes)).alias("weighted_bpm"),
            *(
                F.sum(expr).alias(f"{name}_minutes")
                for name, expr in zip(zones, zone_minutes)
            ),
        )
    )


def _rank_daily_readings(points: DataFrame) -> DataFrame:
    readings = points.filter(is_valid_heart_rate()).select(
        "subject_id", start_date(), "value"
    )
    return rank_values_banded(readings, ["subject_id", "date"], "value")


def compute_resting_trend(points: DataFrame) -> DataFrame:
    """Compute resting heart rate as each day's interpolated 10th percentile, with its 7-day rolling mean.

    Each day's percentile needs at most two rows, so one shuffle by subject serves both the aggregation and the window.
    """
    return (
        _rank_daily_readings(points)
        .filter(brackets_percentile(0.1))
        .repartition("subject_id")
        .groupBy("subject_id", "date")
        .agg(percentile("value", 0.1).alias("resting_bpm"))
        .withColumn(
            "trend_7d",
            F.avg("resting_bpm").over(trailing_days_window(["subject_id"], 7)),
        )
    )


def select_resting_readings(points: DataFrame) -> DataFrame:
    """Return resting heart rate as each day's nearest-rank 10th percentile, which is always an actual reading."""
    return (
        _rank_daily_readings(points)
        .filter(contains_rank(F.ceil(F.col("total") / 10)))
        .select("subject_id", "date", F.col("value").alias("resting_bpm"))
    )


def detect_resting_alerts(
    points: DataFrame, margin: float = ALERT_MARGIN_BPM
) -> DataFrame:
    """Return the days whose resting rate is at least ``margin`` above the lower median of the previous four weeks."""
    baseline_readings = F.collect_list("resting_bpm").over(
        days_before(["subject_id"], BASELINE_DAYS)
    )
    lower_median = F.get(
        F.sort_array("recent"), ((F.size("recent") - 1) / 2).cast("int")
    )
    return (
        select_resting_readings(points)
        .withColumn("recent", baseline_readings)
        .withColumns(
            {
                "baseline_bpm": lower_median,
                "baseline_days": F.size("recent").cast("long"),
            }
        )
        .filter(F.col("baseline_days") >= MIN_BASELINE_DAYS)
        .filter(F.round(F.col("resting_bpm") - F.col("baseline_bpm"), 6) >= margin)
        .drop("recent")
    )
