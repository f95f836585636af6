"""Alternatives to grouping points by UTC start date: splitting at midnight and grouping by local time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.points import (
    has_positive_duration,
    is_any_metric,
    is_metric,
    is_sleep_segment,
    metric_value,
)
from pulselake.functions.times import (
    HOUR,
    dates_in_interval,
    elapsed_micros,
    micros,
    utc_midnight,
    utc_date,
    utc_hour,
)
from pulselake.functions.zones import DEFAULT_ZONE, to_local_time, zone_or_default
from pulselake.metrics import HEART_RATE, SLEEP, STEPS
from pulselake.operators.skew import join_lookup


def split_at_midnight(points: DataFrame) -> DataFrame:
    """Compute daily steps and exact sleep hours, prorating spans that cross midnight by their time in each day."""
    dates = F.when(
        has_positive_duration(), dates_in_interval("start_time", "end_time")
    ).otherwise(F.array(utc_date("start_time")))
    micros_on_date = elapsed_micros(
        F.greatest("start_time", utc_midnight("date")),
        F.least("end_time", utc_midnight(F.date_add("date", 1))),
    )
    prorated_amount = (
        F.when(is_metric(SLEEP), micros_on_date / micros(HOUR))
        .when(
            has_positive_duration(),
            F.col("value") * (micros_on_date / elapsed_micros()),
        )
        .otherwise(F.col("value"))
    )
    return (
        points.filter(is_any_metric([SLEEP, STEPS]))
        .filter(is_sleep_segment() | (is_metric(STEPS) & F.col("value").isNotNull()))
        .withColumn("date", F.explode(dates))
        .groupBy("subject_id", "date", "data_type")
        .agg(F.sum(prorated_amount).alias("amount"))
    )


def with_local_time(points: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add ``zone_used`` (UTC if unknown) and derive ``local_time``, ``local_date`` and ``local_hour`` from the start time."""
    time_zones = subjects.select(
        "subject_id", zone_or_default(F.col("time_zone")).alias("zone_used")
    )
    return (
        join_lookup(points, time_zones, "subject_id")
        .fillna({"zone_used": DEFAULT_ZONE})
        .withColumn("local_time", to_local_time("start_time", F.col("zone_used")))
        .withColumns(
            {"local_date": utc_date("local_time"), "local_hour": utc_hour("local_time")}
        )
    )


def compute_local_daily_metrics(points: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the daily report by each subject's local date."""
    return (
        with_local_time(points, subjects)
        .groupBy("subject_id", "local_date", "data_type", "zone_used")
        .agg(metric_value().alias("metric_value"))
    )


def compute_weekly_profile(points: DataFrame, subjects: DataFrame) -> DataFrame:
    """Aggregate each subject's steps and mean heart rate by local ISO weekday (Monday = 1) and local hour."""
    readings = points.filter(is_any_metric([STEPS, HEART_RATE]) & (F.col("value") > 0))
    steps, bpm = (
        F.when(is_metric(metric), F.col("value")) for metric in (STEPS, HEART_RATE)
    )
    return (
        with_local_time(readings, subjects)
        .groupBy(
            "subject_id",
            (F.weekday("local_date") + 1).alias("iso_weekday"),
            "local_hour",
        )
        .agg(
            F.coalesce(F.sum(steps), F.lit(0.0)).alias("steps"),
            F.count_distinct(F.when(is_metric(STEPS), F.col("local_date"))).alias(
                "step_days"
            ),
            F.avg(bpm).alias("avg_bpm"),
        )
    )
