"""Daily, weekly and sleep stage reports, each a single aggregation of current points.

Each point is attributed entirely to its UTC start date. Days without points produce no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.numbers import count_distinct_small
from pulselake.functions.points import is_metric, metric_value, sleep_stage, start_date
from pulselake.functions.times import elapsed_minutes, week_start
from pulselake.metrics import SLEEP, STEPS


def daily_metrics(points: DataFrame) -> DataFrame:
    """Aggregate total steps, mean heart rate and sleep hours per subject and day, with point counts."""
    return points.groupBy("subject_id", start_date(), "data_type").agg(
        metric_value().alias("metric_value"), F.count("*").alias("points")
    )


def weekly_metrics(points: DataFrame) -> DataFrame:
    """Aggregate total steps, the mean of all heart rates and sleep per recorded day by subject and week (Mon-Sun)."""
    days_with_data = count_distinct_small(F.weekday(start_date()))
    return points.groupBy(
        "subject_id", week_start(start_date()).alias("week_start"), "data_type"
    ).agg(
        F.try_divide(
            metric_value(), F.when(is_metric(SLEEP), days_with_data).otherwise(1)
        ).alias("metric_value"),
        days_with_data.alias("days_with_data"),
    )


def sleep_stage_hours(points: DataFrame) -> DataFrame:
    """Sum hours per subject, day and sleep stage. Unknown codes are grouped under a null stage."""
    return (
        points.filter(is_metric(SLEEP))
        .groupBy("subject_id", start_date(), sleep_stage().alias("sleep_stage"))
        .agg((F.sum(elapsed_minutes()) / 60).alias("duration_hours"))
    )


def daily_steps(daily_df: DataFrame) -> DataFrame:
    """Select the step rows of the daily report as ``subject_id, date, steps``."""
    return daily_df.filter(is_metric(STEPS)).select(
        "subject_id", "date", F.col("metric_value").alias("steps")
    )
