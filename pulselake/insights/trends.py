"""Longer-term trends. All functions take the daily report as input to avoid rescanning the raw data points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.daily import trailing_days_window
from pulselake.functions.points import is_any_metric, is_metric
from pulselake.metrics import HEART_RATE, SERIES_KEY, SLEEP, STEPS

OVERVIEW_COLUMNS = {STEPS: "steps", SLEEP: "sleep_hours", HEART_RATE: "avg_bpm"}

MIN_CORRELATION_PAIRS = 7


def overview(daily_df: DataFrame) -> DataFrame:
    """Pivot steps, sleep hours and mean heart rate to one row per subject and date. Missing metrics are null."""
    metric_cols = (
        F.max(F.when(is_metric(metric), F.col("metric_value"))).alias(name)
        for metric, name in OVERVIEW_COLUMNS.items()
    )
    return (
        daily_df.filter(is_any_metric(OVERVIEW_COLUMNS))
        .groupBy("subject_id", "date")
        .agg(*metric_cols)
    )


def compute_rolling_means(daily_df: DataFrame) -> DataFrame:
    """Return each daily value with its rolling mean over 7 and 28 calendar days, ignoring missing days."""
    window_7d = trailing_days_window(SERIES_KEY, 7)
    window_28d = trailing_days_window(SERIES_KEY, 28)
    return daily_df.select(
        "subject_id",
        "date",
        "data_type",
        "metric_value",
        F.avg("metric_value").over(window_7d).alias("mean_7d"),
        F.avg("metric_value").over(window_28d).alias("mean_28d"),
        F.count("metric_value").over(window_28d).alias("days_28d"),
    )


def aggregate_by_month(daily_df: DataFrame) -> DataFrame:
    """Compute the mean, min and max daily value per month, along with the previous calendar month's mean."""
    month_index = 12 * F.year("month_start") + F.month("month_start")
    prev_month_window = (
        Window.partitionBy(*SERIES_KEY).orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        daily_df.filter(F.col("metric_value").isNotNull())
        .groupBy(
            "subject_id", F.trunc("date", "month").alias("month_start"), "data_type"
        )
        .agg(
            F.count("*").alias("days"),
            F.avg("metric_value").alias("mean_daily"),
            F.min("metric_value").alias("min_daily"),
            F.max("metric_value").alias("max_daily"),
        )
        .withColumn("previous_mean", F.max("mean_daily").over(prev_month_window))
    )


def correlate_steps_with_sleep(
    daily_df: DataFrame, lags: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Compute the Pearson correlation between daily steps and sleep ``lag`` days later, per subject and lag."""
    window = Window.partitionBy("subject_id").orderBy(F.unix_date("date"))
    sleep_by_lag = (
        F.struct(
            F.lit(lag).alias("lag_days"),
            F.max("sleep_hours").over(window.rangeBetween(lag, lag)).alias("sleep"),
        )
        for lag in lags
    )
    has_variance = (F.min("steps") < F.max("steps")) & (F.min("sleep") < F.max("sleep"))
    pearson = F.try_divide(
        F.covar_pop("steps", "sleep"), F.stddev_pop("steps") * F.stddev_pop("sleep")
    )
    return (
        overview(daily_df.filter(is_any_metric([STEPS, SLEEP])))
        .withColumn("later_sleep", F.array(*sleep_by_lag))
        .select("subject_id", "steps", F.inline("later_sleep"))
        .dropna()
        .groupBy("subject_id", "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter(F.col("pairs") >= MIN_CORRELATION_PAIRS)
    )
