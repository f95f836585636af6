"""Ingest API responses into the raw log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulselake.operators.frames import collect_distinct_days
from pulselake.periods import DaySet
from pulselake.session import bounded_tasks, cached, run_concurrently
from pulselake.sources.feeds import Feed
from pulselake.sources.responses import (
    filter_accepted,
    decode_responses,
    filter_rejected,
)
from pulselake.warehouse.layout import RAW, REJECTED_POINTS, Warehouse
from pulselake.warehouse.upserts import insert_missing


def ingest(warehouse: Warehouse, responses: DataFrame, feeds: Sequence[Feed]) -> DaySet:
    """Append the points in ``responses`` to the raw log and quarantine records that cannot be loaded.

    Each response body is parsed once for both tables. Reloading a response appends duplicate raw rows, which
    staging deduplicates, but does not duplicate rejected records. Return the start dates of the appended points.
    """
    with bounded_tasks(responses), cached(
        decode_responses(responses.drop("range_id"), feeds)
    ) as decoded:
        days = collect_distinct_days(filter_accepted(decoded), RAW.row_day())
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[RAW].append(filter_accepted(decoded)),
            lambda: insert_missing(
                warehouse[REJECTED_POINTS], filter_rejected(decoded)
            ),
        )
    return days
