"""Diagnostics on raw feed responses.

Response bodies are reduced to a few small rows in the task that reads them. They are never
shuffled, even to deduplicate redelivered responses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.daily import consecutive_days_group_id
from pulselake.functions.points import start_date
from pulselake.functions.times import dates_in_interval, nanos_to_timestamp
from pulselake.functions.wire import parse_nanos, parse_range, point_to_json
from pulselake.metrics import POINT_KEY, SERIES_KEY
from pulselake.operators.frames import collect_distinct_days
from pulselake.operators.skew import enable_skew_split
from pulselake.periods import RunWindow
from pulselake.session import materialize
from pulselake.sources.bodies import parse_body
from pulselake.sources.catalogs import parse_catalogs, sources_of_type
from pulselake.sources.feeds import (
    Feed,
    feed_setting,
    filter_feeds_by_metrics,
    is_from_feeds,
)
from pulselake.sources.responses import has_failed, in_requested_range, parse_responses

_RESPONSE_KEY = ("subject_id", "response_id")
_JSON_OBJECT_SCHEMA = "MAP<STRING, STRING>"


def _parse_start_nanos(point: Column) -> Column:
    return parse_nanos(point["startTimeNanos"])


def _filter_points_in_window(window: RunWindow) -> Column:
    return F.filter(
        "payload.point",
        lambda point: window.holds(nanos_to_timestamp(_parse_start_nanos(point))),
    )


def _count_deduplicated_items(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``items`` per response and ``keys``, excluding duplicate deliveries of the response.

    Exactly one item per delivery has ``is_first`` set, so counting that flag gives the number of deliveries.
    """
    delivery_count = F.sum("firsts").over(Window.partitionBy(*_RESPONSE_KEY))
    return (
        items.groupBy(*_RESPONSE_KEY, *keys)
        .agg(F.count("*").alias("items"), F.count_if("is_first").alias("firsts"))
        .select(
            *_RESPONSE_KEY,
            *keys,
            F.call_function("div", F.col("items"), delivery_count).alias("items"),
        )
    )


def count_points_by_feed(responses: DataFrame, window: RunWindow) -> DataFrame:
    """Count responses, failed responses and points starting in ``window`` per account and feed."""
    point_count = F.coalesce(F.array_size(_filter_points_in_window(window)), F.lit(0))
    return (
        parse_responses(responses)
        .select(
            *_RESPONSE_KEY,
            "source_id",
            has_failed().alias("failed"),
            point_count.alias("points"),
        )
        .distinct()
        .groupBy("subject_id", "source_id")
        .agg(
            F.count("*").alias("responses"),
            F.count_if("failed").alias("failed_responses"),
            F.sum("points").alias("points"),
        )
        .withColumn("is_empty", F.col("points") == 0)
    )


def get_latest_points(responses: DataFrame) -> DataFrame:
    """Return the point with the latest start time per account and feed, breaking ties by latest delivery."""
    sort_keys = F.transform(
        "payload.point",
        lambda point, index: F.struct(
            _parse_start_nanos(point).alias("nanos"), index.alias("index")
        ),
    )
    point = F.get("payload.point", F.col("last.index")).alias("point")
    first_value = F.get("latest.point.value", 0)
    return (
        parse_responses(responses)
        .withColumn("last", F.array_max(sort_keys))
        .groupBy("subject_id", "source_id")
        .agg(
            F.max(
                F.struct(
                    "last.nanos", "extracted_at", "response_id", "last.index", point
                )
            ).alias("latest")
        )
        .filter(F.col("latest.nanos").isNotNull())
        .select(
            "subject_id",
            "source_id",
            "latest.response_id",
            F.col("latest.index").alias("point_index"),
            nanos_to_timestamp(F.col("latest.nanos")).alias("start_time"),
            first_value["intVal"].try_cast("long").alias("int_value"),
            first_value["fpVal"].alias("fp_value"),
            point_to_json(F.col("latest.point")).alias("point_json"),
        )
    )


def get_top_origins(responses: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` device feeds by point count, with the number of accounts using each."""
    origins = (
        parse_responses(responses)
        .select(
            *_RESPONSE_KEY,
            F.posexplode("payload.point.originDataSourceId").alias(
                "index", "origin_id"
            ),
        )
        .withColumn("is_first", F.col("index") == 0)
    )
    top_origins = (
        _count_deduplicated_items(origins, ["origin_id"])
        .filter(F.col("origin_id").isNotNull())
        .groupBy("origin_id")
        .agg(
            F.sum("items").alias("points"),
            F.count_distinct("subject_id").alias("subjects"),
        )
        .orderBy(F.desc("points"), "origin_id")
        .limit(top_n)
    )
    sorted_origins = F.sort_array(
        F.collect_list(F.struct(-F.col("points"), *top_origins.columns))
    )
    return (
        top_origins.agg(sorted_origins.alias("leaders"))
        .select(F.posexplode("leaders").alias("index", "leader"))
        .select(
            "leader.origin_id",
            (F.col("index") + 1).alias("place"),
            "leader.points",
            "leader.subjects",
        )
    )


def profile_json_keys(responses: DataFrame) -> DataFrame:
    """Count the objects containing each JSON key, per feed and nesting level (response, point, value)."""

    def extract_keys(level: str, objects: Column) -> Column:
        non_null_objects = F.array_compact(F.coalesce(objects, F.array()))
        return F.transform(
            non_null_objects, lambda obj: F.struct(F.lit(level), F.map_keys(obj))
        )

    # A map schema preserves unknown keys but turns nested values into strings, so parse each level separately.
    points = F.from_json("body", f"point ARRAY<{_JSON_OBJECT_SCHEMA}>")["point"]
    values = F.from_json(
        "body", f"point ARRAY<STRUCT<value ARRAY<{_JSON_OBJECT_SCHEMA}>>>"
    )["point"]["value"]
    all_levels = F.concat(
        extract_keys("response", F.array("payload")),
        extract_keys("point", points),
        extract_keys("value", F.flatten(F.array_compact(values))),
    )
    object_keys = F.inline(F.when(F.col("payload").isNotNull(), all_levels)).alias(
        "object_level", "keys"
    )
    objects = (
        parse_body(responses, _JSON_OBJECT_SCHEMA)
        .select(*_RESPONSE_KEY, "source_id", object_keys)
        .withColumn("is_first", F.col("object_level") == "response")
    )
    group_cols = ["source_id", "object_level"]
    # Every object is also counted under a null key, which gives the total for its level.
    total = F.max(F.when(F.col("key_name").isNull(), F.col("objects_with_key"))).over(
        Window.partitionBy(*group_cols)
    )
    return (
        _count_deduplicated_items(objects, [*group_cols, "keys"])
        .select(
            *group_cols,
            "items",
            F.explode(F.array_append("keys", F.lit(None).cast("string"))).alias(
                "key_name"
            ),
        )
        .groupBy(*group_cols, "key_name")
        .agg(F.sum("items").alias("objects_with_key"))
        .withColumn("objects", total)
        .filter(F.col("key_name").isNotNull())
    )


def diagnose_metric(
    catalogs: DataFrame,
    responses: DataFrame,
    feeds: Sequence[Feed],
    metric: str,
    window: RunWindow,
) -> DataFrame:
    """Diagnose a missing ``metric`` per account by reporting its available feeds and the ingested feed's status.

    ``status`` is ``no_response``, ``error`` if the latest response failed, ``empty`` if no point
    starts in ``window``, or ``ok``. ``latest_point`` is the last delivered point starting in ``window``.
    """
    listing = F.when(
        F.col("feeds").isNotNull(), F.struct("listed_at", "listing_id", "feeds")
    )
    listings = (
        parse_catalogs(catalogs)
        .withColumn("feeds", F.array_size(sources_of_type(metric)))
        .select("subject_id", listing.alias("listing"))
    )
    is_loaded = is_from_feeds(filter_feeds_by_metrics(feeds, [metric]))
    diagnostics = (
        _extract_response_diagnostics(responses.filter(is_loaded), window)
        .unionByName(listings, allowMissingColumns=True)
        .unionByName(
            responses.filter(~is_loaded).select("subject_id"), allowMissingColumns=True
        )
    )
    status = (
        F.when(F.col("newest").isNull(), "no_response")
        .when(F.col("newest.failed"), "error")
        .when(F.col("points") == 0, "empty")
        .otherwise("ok")
    )
    return (
        diagnostics.groupBy("subject_id")
        .agg(
            *(F.max(name).alias(name) for name in ("listing", "newest", "latest")),
            F.count_distinct("start").alias("points"),
        )
        .select(
            "subject_id",
            F.coalesce("listing.feeds", F.lit(0)).cast("long").alias(f"{metric}_feeds"),
            status.alias("status"),
            "points",
            _parse_start_nanos(F.col("latest.point")).alias("latest_start_nanos"),
            point_to_json(F.col("latest.point")).alias("latest_point"),
        )
    )


def _extract_response_diagnostics(responses: DataFrame, window: RunWindow) -> DataFrame:
    """Return one row per point starting in ``window``, and at least one row per response.

    Each response's last row also has its status in ``newest`` and its last in-window point in ``latest``.
    """
    order_cols = ("extracted_at", "response_id")
    is_last = F.col("index") == F.col("found") - 1
    return (
        parse_responses(responses)
        .select(
            "subject_id",
            *order_cols,
            has_failed().alias("failed"),
            _filter_points_in_window(window).alias("recent"),
        )
        .withColumn("found", F.array_size("recent"))
        .select("*", F.posexplode_outer("recent").alias("index", "point"))
        .select(
            "subject_id",
            _parse_start_nanos(F.col("point")).alias("start"),
            F.when(
                is_last | F.col("index").isNull(), F.struct(*order_cols, "failed")
            ).alias("newest"),
            F.when(is_last, F.struct(*order_cols, "point")).alias("latest"),
        )
    )


def find_upstream_deletes(
    points: DataFrame, responses: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return current ``points`` missing from the latest successful responses for their day, as of ``checked_at``.

    Requested ranges are whole days, so responses are aggregated to the latest check per day. This
    avoids comparing each point with every response that covers it.
    """
    successful_responses = materialize(
        parse_responses(responses.filter(is_from_feeds(feeds)))
        .filter(~has_failed())
        .select(
            "subject_id",
            feed_setting(feeds, "data_type").alias("data_type"),
            "range_id",
            F.col("extracted_at").alias("checked_at"),
            F.transform(
                "payload.point",
                lambda point: nanos_to_timestamp(_parse_start_nanos(point)),
            ).alias("starts"),
        )
    )
    range_start, range_end = parse_range(F.col("range_id"))
    latest_checks = (
        successful_responses.filter(range_start < range_end)
        .withColumn("date", F.explode(dates_in_interval(range_start, range_end)))
        .groupBy(*SERIES_KEY, "date")
        .agg(F.max("checked_at").alias("checked_at"))
    )
    upstream_points = successful_responses.withColumn(
        "start_time", F.explode("starts")
    ).filter(in_requested_range())
    return (
        points.filter(
            collect_distinct_days(latest_checks, F.col("date")).holds(
                F.col("start_time")
            )
        )
        .withColumn("date", start_date())
        .join(enable_skew_split(latest_checks), [*SERIES_KEY, "date"])
        .filter(F.col("checked_at") > F.col("extracted_at"))
        .join(
            upstream_points.select(*POINT_KEY, "checked_at").distinct(),
            [*POINT_KEY, "checked_at"],
            "left_anti",
        )
        .select(*POINT_KEY, "value", "extracted_at", "checked_at")
    )


def find_failed_ranges(responses: DataFrame) -> DataFrame:
    """Return the half-open date ranges for which every request failed, per account and feed.

    Unlike gaps in the points, these are not caused by the device, so a retry may recover the data.
    """
    feed_key, (range_start, range_end) = ["subject_id", "source_id"], parse_range(
        F.col("range_id")
    )
    return (
        parse_body(responses, "STRUCT<error STRUCT<code BIGINT>>")
        .filter(range_start < range_end)
        .withColumn("date", F.explode(dates_in_interval(range_start, range_end)))
        .groupBy(*feed_key, "date")
        .agg(
            F.bool_and(has_failed()).alias("failed"),
            F.max("extracted_at").alias("extracted_at"),
        )
        .filter("failed")
        .withColumn("run", consecutive_days_group_id(feed_key))
        .groupBy(*feed_key, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.date_add(F.max("date"), 1).alias("end_date"),
            F.max("extracted_at").alias("last_tried_at"),
        )
        .drop("run")
    )
