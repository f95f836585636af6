"""Streaming jobs that load the warehouse layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pulselake.metrics import VERSION_ORDER
from pulselake.operators.staging import staged_points
from pulselake.plans.ingest import ingest
from pulselake.plans.refresh import refresh
from pulselake.plans.runs import Run
from pulselake.session import cached, run_concurrently
from pulselake.sources.feeds import Feed
from pulselake.sources.responses import (
    filter_accepted,
    decode_responses,
    filter_rejected,
)
from pulselake.streaming.runner import for_each_batch
from pulselake.warehouse.layout import RAW, REJECTED_POINTS, STAGING, Warehouse
from pulselake.warehouse.table import TableSpec
from pulselake.warehouse.upserts import insert_missing, merge

RECEIVED_POINTS = TableSpec(
    "received_points",
    f"response_id BIGINT, point_index INT, {RAW.columns}",
    REJECTED_POINTS.day,
    REJECTED_POINTS.time,
    key=REJECTED_POINTS.key,
)


def maintain_warehouse(
    responses: DataFrame, warehouse: Warehouse, feeds: Sequence[Feed]
) -> DataStreamWriter:
    """Ingest each batch of ``responses`` and refresh every layer for the affected days and weeks."""

    def process_batch(batch: DataFrame) -> None:
        if days := ingest(warehouse, batch, feeds):
            refresh(warehouse, Run(days))

    return for_each_batch(responses, warehouse, "warehouse", process_batch)


def receive_once(
    responses: DataFrame, warehouse: Warehouse, feeds: Sequence[Feed]
) -> DataStreamWriter:
    """Append each response's accepted and rejected rows exactly once.

    A redelivered response has the same extraction time as the original, so deduplication only needs that
    day's partition. This handles arbitrarily late redeliveries without keeping an unbounded set of IDs.
    """

    def process_batch(batch: DataFrame) -> None:
        with cached(decode_responses(batch.drop("range_id"), feeds)) as decoded:
            run_concurrently(
                warehouse.spark,
                lambda: insert_missing(
                    warehouse[RECEIVED_POINTS], filter_accepted(decoded)
                ),
                lambda: insert_missing(
                    warehouse[REJECTED_POINTS], filter_rejected(decoded)
                ),
            )

    return for_each_batch(responses, warehouse, RECEIVED_POINTS.name, process_batch)


def maintain_staging(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert incoming ``raw`` rows into staging. An older version never replaces a newer one."""
    return for_each_batch(
        raw,
        warehouse,
        STAGING.name,
        lambda batch: merge(warehouse[STAGING], staged_points(batch), VERSION_ORDER),
    )
