"""Classify sleep stages from heart rate for devices that record sleep without stages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.daily import centered_days_window
from pulselake.functions.numbers import clamp, argmax_key
from pulselake.functions.points import (
    is_valid_heart_rate,
    is_sleep_segment,
    sleep_stage,
    start_date,
)
from pulselake.functions.times import HOUR, elapsed_micros, micros
from pulselake.metrics import SLEEPING_BPM_RANGE
from pulselake.models.logistic import fit_logits
from pulselake.operators.running import with_running_aggregates
from pulselake.session import materialize

LEARNED_STAGES = ("light", "deep", "rem")
UNSTAGED_SLEEP = "sleep"


def classify_stages(points: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict light, deep or REM for unstaged sleep segments, and for staged segments from ``cutoff`` onward.

    Heart rate falls in deep sleep and rises in REM, so the features are the segment's deviation from
    the subject's daily and weekly baseline sleeping heart rate, along with its duration.
    """
    segments = _with_baseline_heart_rate(_compute_segment_heart_rate(points))
    features = [
        clamp(F.col("bpm") - F.col("day_bpm"), -15, 15),
        clamp(F.col("bpm") - F.col("week_bpm"), -15, 15),
        F.log(clamp(F.col("hours"), 0.1, 3)),
    ]
    stages = F.lit(list(LEARNED_STAGES))
    is_training = F.col("recorded_stage").isNotNull() & (F.col("start_time") < cutoff)
    label = F.array_position(stages, F.col("recorded_stage")) - 1
    logits = fit_logits(
        segments.filter(is_training), features, label, len(LEARNED_STAGES)
    )
    prediction = argmax_key(dict(zip(LEARNED_STAGES, logits))).alias("predicted_stage")
    return segments.filter(~is_training).select(
        "subject_id", "start_time", "samples", "recorded_stage", prediction
    )


def _compute_segment_heart_rate(points: DataFrame) -> DataFrame:
    """Compute the count (``samples``) and mean (``bpm``) of heart rate readings for each asleep segment that has any.

    A segment's total is the subject's running total at its end minus the running total at its start. This
    supports overlapping segments and avoids a range join between segments and samples.
    """
    segment = F.struct(
        "start_time",
        (elapsed_micros() / micros(HOUR)).alias("hours"),
        F.nullif(sleep_stage(), F.lit(UNSTAGED_SLEEP)).alias("recorded_stage"),
    )
    signed_endpoints = F.stack(
        F.lit(2), "start_time", F.lit(-1), "end_time", F.lit(1)
    ).alias("start_time", "sign")
    boundaries = (
        points.filter(
            is_sleep_segment() & sleep_stage().isin(UNSTAGED_SLEEP, *LEARNED_STAGES)
        )
        .withColumn("segment", segment)
        .select("subject_id", "segment", signed_endpoints)
    )
    samples = points.filter(is_valid_heart_rate()).select(
        "subject_id", "start_time", "value"
    )
    sum_columns = {
        "samples": F.col("value").isNotNull().cast("int"),
        "bpm": clamp(F.col("value"), *SLEEPING_BPM_RANGE),
    }
    events = boundaries.unionByName(samples, allowMissingColumns=True)
    return (
        with_running_aggregates(
            events,
            ["subject_id"],
            F.sum,
            sum_columns,
            ties=[F.asc_nulls_first("value")],
        )
        .filter(F.col("sign").isNotNull())
        .groupBy("subject_id", "segment")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in sum_columns))
        .filter(F.col("samples") > 0)
        .select(
            "subject_id",
            "segment.*",
            "samples",
            F.try_divide("bpm", "samples").alias("bpm"),
        )
    )


def _with_baseline_heart_rate(segments: DataFrame) -> DataFrame:
    dated_segments = materialize(segments.withColumn("date", start_date()))
    baselines = dated_segments.groupBy("subject_id", "date").agg(
        F.avg("bpm").alias("day_bpm")
    )
    week_bpm = F.percentile("day_bpm", 0.5).over(
        centered_days_window(["subject_id"], 3)
    )
    return dated_segments.join(
        baselines.withColumn("week_bpm", week_bpm), ["subject_id", "date"]
    )
