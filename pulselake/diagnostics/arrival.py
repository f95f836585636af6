"""Diagnostics for late and missing points: sync lag, lookback coverage and gaps to backfill."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.points import is_any_metric, start_date
from pulselake.functions.times import HOUR, elapsed_micros, micros, utc_date
from pulselake.metrics import (
    DEFAULT_METRICS,
    OVERDUE_AFTER,
    POINT_KEY,
    SERIES_KEY,
    VERSION_ORDER,
)
from pulselake.operators.ranking import (
    value_band,
    brackets_percentile,
    percentile,
    rank_bands,
    rank_within_bands,
)
from pulselake.operators.skew import join_lookup
from pulselake.periods import RunWindow


def compute_sync_lag(
    raw_df: DataFrame, subjects_df: DataFrame, device_models_df: DataFrame
) -> DataFrame:
    """Compute the exact median and p95 lag to first extraction, in hours, per device kind and metric.

    Groups can be heavily skewed, so a histogram locates each percentile and only the lags in
    those few buckets are sorted.
    """
    group_cols = ["device_kind", "data_type"]
    device_kinds_df = join_lookup(
        subjects_df, device_models_df.select("model_code", "device_kind"), "model_code"
    )
    first_seen_df = (
        raw_df.filter(F.col("start_time").isNotNull())
        .groupBy(*POINT_KEY)
        .agg(F.min("extracted_at").alias("first_seen"))
    )
    lag_hours = elapsed_micros("start_time", "first_seen") / micros(HOUR)
    lags_df = join_lookup(
        first_seen_df, device_kinds_df.select("subject_id", "device_kind"), "subject_id"
    ).select(
        F.coalesce("device_kind", F.lit("unknown")).alias("device_kind"),
        "data_type",
        lag_hours.alias("hours"),
        # Offset by the overdue threshold so no bucket spans it and the histogram gives the overdue count.
        value_band(lag_hours - OVERDUE_AFTER / HOUR).alias("band"),
    )
    histogram_df = rank_bands(lags_df, group_cols)
    bucket_row_count = F.col("through") - F.col("below")
    counts_df = histogram_df.groupBy(*group_cols).agg(
        F.sum(bucket_row_count).alias("points"),
        F.sum(F.when(F.col("band") > 0, bucket_row_count).otherwise(0)).alias(
            "over_3_days"
        ),
    )
    return (
        rank_within_bands(
            lags_df,
            histogram_df.filter(brackets_percentile(0.5) | brackets_percentile(0.95)),
            group_cols,
            "hours",
        )
        .groupBy(*group_cols)
        .agg(
            percentile("hours", 0.5).alias("median_hours"),
            percentile("hours", 0.95).alias("p95_hours"),
        )
        .join(counts_df, group_cols)
        .select(*group_cols, "points", "median_hours", "p95_hours", "over_3_days")
    )


def compute_lookback_coverage(
    raw_df: DataFrame, max_lookback_days: int = 14
) -> DataFrame:
    """Compute coverage per metric for each lookback from 1 to ``max_lookback_days`` days.

    ``caught`` counts points first seen within the lookback; ``settled`` counts those whose final version was too.
    """
    first_seen = F.min("extracted_at").alias("first_seen")
    versions_df = (
        raw_df.filter(F.col("start_time").isNotNull())
        .groupBy(*POINT_KEY, "end_time", "value")
        .agg(first_seen, F.max("extracted_at").alias("extracted_at"))
    )
    points_df = versions_df.groupBy(*POINT_KEY).agg(
        F.min("first_seen").alias("caught"),
        F.max(F.struct(*VERSION_ORDER, "first_seen"))["first_seen"].alias("settled"),
    )
    arrival_cols = ("caught", "settled")
    lag_days = (
        F.datediff(utc_date(name), start_date()).alias(name) for name in arrival_cols
    )
    covered_counts = (
        F.when(F.col(name) <= F.col("lookback_days"), F.col("count")).otherwise(0)
        for name in arrival_cols
    )
    return (
        points_df.groupBy("data_type", *lag_days)
        .count()
        .withColumn(
            "lookback_days", F.explode(F.sequence(F.lit(1), F.lit(max_lookback_days)))
        )
        .groupBy("data_type", "lookback_days")
        .agg(
            F.sum("count").alias("points"),
            *(
                F.sum(count).alias(name)
                for name, count in zip(arrival_cols, covered_counts)
            ),
        )
        .withColumn("caught_share", F.col("caught") / F.col("points"))
    )


def gaps(
    raw_df: DataFrame, window: RunWindow, metrics: Collection[str] = DEFAULT_METRICS
) -> DataFrame:
    """Return the half-open ranges of missing dates after each series' first row in ``window``.

    If a series stops reporting, its last gap extends to the end of the window, provided the window has an end.
    """
    day_window = window.whole_days()
    next_date = F.lead("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    return (
        raw_df.filter(is_any_metric(metrics) & day_window.holds(F.col("start_time")))
        .select(*SERIES_KEY, start_date())
        .distinct()
        .select(
            *SERIES_KEY,
            F.date_add("date", 1).alias("gap_start"),
            F.coalesce(
                next_date, F.lit(day_window.end and day_window.end.date())
            ).alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start"))
        .filter(F.col("missing_days") > 0)
    )
