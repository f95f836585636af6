"""Validate manually entered run requests and convert them into API calls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import DAY, NANOS_PER_MICRO, date_to_nanos, micros
from pulselake.functions.wire import format_range, parse_run_date
from pulselake.metrics import DEFAULT_METRICS
from pulselake.sources.feeds import Feed, feed_setting, feed_values


def build_run_requests(
    df: DataFrame, start: Column, end: Column, metrics: Column, requested_at: datetime
) -> DataFrame:
    """Build one run request per row from its ``subject_id``, ``metrics`` array and ``start`` and ``end`` dates."""
    return df.select(
        F.xxhash64("subject_id", start, end, metrics, F.lit(requested_at)).alias(
            "request_id"
        ),
        "subject_id",
        F.lit(requested_at).alias("requested_at"),
        start.cast("string").alias("start_date"),
        end.cast("string").alias("end_date"),
        metrics.cast("array<string>").alias("data_types"),
        F.lit(False).alias("full_refresh"),
    )


def is_valid() -> Column:
    """Return whether a row from :func:`plan_requests` passed validation."""
    return F.col("status") == "ok"


def plan_requests(requests: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Expand each valid request into one row per requested feed, and return one row per invalid request.

    ``status`` is the first of ``bad_date``, ``empty_range``, ``no_metric`` and ``ok`` that applies.
    Only ``ok`` rows have ``source_id``, ``data_type``, ``start_nanos``, ``end_nanos`` and ``range_id``.
    Requests with null ``data_types`` use the default metrics.
    """
    metrics = F.coalesce("data_types", F.lit(list(DEFAULT_METRICS)))
    sources = F.filter(
        feed_values(feeds, "source_id"),
        lambda source_id: F.array_contains(
            metrics, feed_setting(feeds, "data_type", source_id)
        ),
    )
    start = F.col("start_nanos")
    end = F.col("end_nanos")
    status = (
        F.when(start.isNull() | end.isNull(), "bad_date")
        .when(start >= end, "empty_range")
        .when(F.size("sources") == 0, "no_metric")
        .otherwise("ok")
    )
    return (
        requests.withColumn(
            "start_nanos", date_to_nanos(parse_run_date(F.col("start_date")))
        )
        .withColumn("end_nanos", date_to_nanos(parse_run_date(F.col("end_date"))))
        .withColumn("sources", sources)
        .withColumn("status", status)
        .withColumn("source_id", F.explode_outer(F.when(is_valid(), F.col("sources"))))
        .select(
            *requests.columns,
            "status",
            "source_id",
            feed_setting(feeds, "data_type").alias("data_type"),
            F.when(is_valid(), start).alias("start_nanos"),
            F.when(is_valid(), end).alias("end_nanos"),
            F.when(is_valid(), format_range(start, end)).alias("range_id"),
        )
    )


def split_ranges(valid_requests: DataFrame, max_days: int) -> DataFrame:
    """Split each valid row from :func:`plan_requests` into consecutive ranges of at most ``max_days`` days."""
    max_range_nanos = F.lit(max_days * micros(DAY) * NANOS_PER_MICRO)
    start = F.col("start_nanos")
    end = F.col("end_nanos")
    return (
        valid_requests.withColumn(
            "start_nanos", F.explode(F.sequence(start, end - 1, max_range_nanos))
        )
        .withColumn("end_nanos", start + F.least(max_range_nanos, end - start))
        .withColumn("range_id", format_range(start, end))
    )
