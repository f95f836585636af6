"""Apply all accounts' refresh requests in a single pass instead of one run per request.

Requests overwrite whole days of a metric, so the result of running them in order depends only on the
latest request covering each day and on the data extracted as of that request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake import schemas
from pulselake.functions.points import start_date
from pulselake.functions.times import dates_in_interval
from pulselake.functions.wire import parse_range
from pulselake.metrics import POINT_KEY, SERIES_KEY, VERSION_ORDER
from pulselake.operators.skew import fits_broadcast
from pulselake.operators.staging import deduplicate_by_key, get_point_versions
from pulselake.session import materialize, run_concurrently
from pulselake.sources.feeds import Feed
from pulselake.sources.requests import is_valid, plan_requests
from pulselake.warehouse.layout import STAGING, Warehouse
from pulselake.warehouse.table import TableSpec

REQUESTED_STAGING = TableSpec(
    "requested_staging",
    "subject_id BIGINT, data_type STRING, start_time TIMESTAMP, end_time TIMESTAMP, value DOUBLE, "
    "extracted_at TIMESTAMP, request_id BIGINT",
    STAGING.day,
    STAGING.time,
    key=STAGING.key,
    cluster=STAGING.cluster,
)

REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    f"{schemas.RUN_REQUESTS}, status STRING",
    "requested_date",
    "requested_at",
)


def apply_requests(
    warehouse: Warehouse, raw: DataFrame, requests: DataFrame, feeds: Sequence[Feed]
) -> None:
    """Rebuild ``requested_staging`` from the valid ``requests`` and write invalid ones to ``rejected_requests``."""
    planned = plan_requests(requests, feeds)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[REQUESTED_STAGING].rebuild(
            get_requested_points(raw, planned.filter(is_valid()))
        ),
        lambda: warehouse[REJECTED_REQUESTS].rebuild(planned.filter(~is_valid())),
    )


def get_requested_points(raw: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the staged points after applying ``calls`` in order, each with the ID of the last request to write it."""
    latest_requests = materialize(_get_last_request_per_day(calls))
    if fits_broadcast(latest_requests):
        versions = raw
        latest_requests = F.broadcast(latest_requests)
    else:
        # A sort-merge join shuffles all rows for a series and day to one task, so deduplicate first.
        versions = get_point_versions(raw)
        latest_requests = latest_requests.hint("merge")
    versions_as_of_request = (
        versions.withColumn("date", start_date())
        .join(latest_requests, [*SERIES_KEY, "date"])
        .filter(F.col("extracted_at") <= F.col("requested_at"))
        .select(*POINT_KEY, "date", "end_time", "value", "extracted_at", "request_id")
    )
    return deduplicate_by_key(
        versions_as_of_request, [*SERIES_KEY, "date", "start_time"], VERSION_ORDER
    ).drop("date")


def _get_last_request_per_day(calls: DataFrame) -> DataFrame:
    """Return the latest request for each series and day, excluding those superseded by a later full refresh."""
    request_order = F.struct("requested_at", "request_id")
    last_full_refreshes = (
        calls.filter("full_refresh")
        .groupBy("subject_id")
        .agg(F.max(request_order).alias("last_wipe"))
    )
    return (
        calls.withColumn(
            "date", F.explode(dates_in_interval(*parse_range(F.col("range_id"))))
        )
        .groupBy(*SERIES_KEY, "date")
        .agg(F.max(request_order).alias("last"))
        .join(last_full_refreshes, "subject_id", "left")
        .filter(F.col("last_wipe").isNull() | (F.col("last") >= F.col("last_wipe")))
        .select(*SERIES_KEY, "date", "last.*")
    )
