"""Decode API responses into points. All feeds are processed in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake import schemas
from pulselake.functions.times import nanos_to_timestamp
from pulselake.functions.wire import (
    first_value_or_zero,
    parse_nanos,
    parse_range,
    point_to_json,
)
from pulselake.sources.bodies import parse_body
from pulselake.sources.feeds import Feed, feed_setting, is_from_feeds


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse the body into a ``payload`` column, which is null if the body is not a JSON object."""
    return parse_body(responses, schemas.RESPONSE_BODY)


def has_failed() -> Column:
    """Return whether a parsed response is malformed or reports a service error."""
    return F.col("payload").isNull() | F.col("payload.error").isNotNull()


def in_requested_range() -> Column:
    """Return whether a decoded point starts within its response's requested time range."""
    start, end = parse_range(F.col("range_id"))
    return (F.col("start_time") >= start) & (F.col("start_time") < end)


def decode_responses(
    responses: DataFrame, feeds: Sequence[Feed], *, as_sent: bool = False
) -> DataFrame:
    """Decode responses from ``feeds`` into one row per point and one row per failed response.

    Rows retain all response columns except ``body``. ``reason`` is null for valid points; otherwise it holds
    the rejection reason and ``content`` holds the offending text. Rows are not deduplicated. Split the result
    with :func:`filter_accepted` and :func:`filter_rejected`. If ``as_sent`` is true, each body is parsed a
    second time to add ``point_json``, which contains the point with all of its original fields.
    """
    envelope_cols = [name for name in responses.columns if name != "body"]
    responses, point_arrays = responses.filter(is_from_feeds(feeds)), [
        F.col("payload.point").alias("point")
    ]
    if as_sent:
        responses = parse_body(
            responses, "STRUCT<point ARRAY<STRING>>"
        ).withColumnRenamed("payload", "sent")
        point_arrays.append(F.col("sent.point").alias("point_json"))
    points = parse_responses(responses).select(
        *envelope_cols,
        feed_setting(feeds, "data_type").alias("data_type"),
        feed_setting(feeds, "value_field").alias("value_field"),
        F.when(F.col("payload").isNull(), "unreadable_body")
        .when(has_failed(), "service_error")
        .alias("failure"),
        F.when(has_failed(), F.col("body")).alias("failed_body"),
        F.arrays_zip(*point_arrays).alias("points"),
    )
    point = F.col("element.point")
    points = (
        points.select("*", F.posexplode_outer("points").alias("point_index", "element"))
        .filter(F.col("point_index").isNotNull() | F.col("failure").isNotNull())
        .withColumn(
            "start_time", nanos_to_timestamp(parse_nanos(point["startTimeNanos"]))
        )
        .withColumn("end_time", nanos_to_timestamp(parse_nanos(point["endTimeNanos"])))
    )
    reason = F.coalesce(
        F.col("failure"),
        F.when(F.col("start_time").isNull(), "bad_start")
        .when(F.col("end_time").isNull(), "bad_end")
        .when(point["value"].isNull() | (F.size(point["value"]) == 0), "no_value"),
    )
    return points.select(
        *envelope_cols,
        "data_type",
        "point_index",
        "start_time",
        "end_time",
        first_value_or_zero(point["value"], F.col("value_field")).alias("value"),
        reason.alias("reason"),
        F.when(
            reason.isNotNull(), F.coalesce("failed_body", point_to_json(point))
        ).alias("content"),
        *(["element.point_json"] if as_sent else []),
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded points that passed validation."""
    return decoded.filter(F.col("reason").isNull()).drop("reason", "content")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return invalid points and failed responses. ``point_index`` is null for failed responses."""
    return decoded.filter(F.col("reason").isNotNull()).drop(
        "start_time", "end_time", "value"
    )
