"""Lineage from staged points to their source responses and original payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.metrics import POINT_KEY, VERSION_ORDER
from pulselake.sources.feeds import Feed
from pulselake.sources.responses import filter_accepted, decode_responses

DECLARED_KEYS = ["startTimeNanos", "endTimeNanos", "originDataSourceId", "value"]


def trace_point_lineage(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the source response, array index and original JSON of each point's staged version.

    Ties are broken by latest delivery. ``deliveries`` is the number of distinct responses containing the point,
    and ``extra_keys`` lists the fields that are not in the ingestion schema.
    """
    version = F.struct(*VERSION_ORDER, "response_id", "point_index", "point_json")
    point_json = F.col("kept.point_json")
    extra_keys = F.array_except(F.json_object_keys(point_json), F.lit(DECLARED_KEYS))
    return (
        filter_accepted(decode_responses(responses, feeds, as_sent=True))
        .groupBy(*POINT_KEY, "response_id")
        .agg(F.max(version).alias("kept"))
        .groupBy(*POINT_KEY)
        .agg(F.max("kept").alias("kept"), F.count("*").alias("deliveries"))
        .select(
            *POINT_KEY,
            "kept.value",
            "kept.extracted_at",
            "kept.response_id",
            "kept.point_index",
            F.get_json_object(point_json, "$.originDataSourceId").alias("origin"),
            "deliveries",
            F.array_join(F.sort_array(extra_keys), ",").alias("extra_keys"),
            point_json.alias("point_json"),
        )
    )
