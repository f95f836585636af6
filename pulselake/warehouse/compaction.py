"""Compact the raw log, which accumulates redundant versions as existing points are re-extracted."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import functions as F

from pulselake.operators.frames import collect_distinct_days, split_by_extraction
from pulselake.operators.staging import current_points
from pulselake.periods import Moment, to_instant
from pulselake.warehouse.layout import RAW, Warehouse
from pulselake.warehouse.table import TableSpec

COMPACTIONS = TableSpec(
    "compactions",
    "compacted_at TIMESTAMP, horizon TIMESTAMP, rows_before BIGINT, rows_after BIGINT",
    "compacted_date",
    "compacted_at",
)


def compact_raw(warehouse: Warehouse, horizon: Moment) -> None:
    """Deduplicate rows extracted before ``horizon``, keeping each point's latest version, and record the row counts.

    Staging as of the horizon or later is unchanged. Later rows and rows with a null start time are retained. Each day
    partition is replaced as a unit, so an interrupted run loses no data and can be retried. Streams reading the log
    treat the rewritten files as new input, which only affects row counts.
    """
    log = warehouse[RAW]
    all_rows = log.read_for_update(with_day=True)
    rows_before = all_rows.count()
    if days := collect_distinct_days(
        split_by_extraction(all_rows, horizon)[0], F.col(RAW.day)
    ):
        old_rows, recent_rows = split_by_extraction(log.read(days), horizon)
        log.rewrite_days(
            days, log.spread(current_points(old_rows).unionByName(recent_rows))
        )
    audit_record = {
        "compacted_at": datetime.now(UTC),
        "horizon": to_instant(horizon),
        "rows_before": rows_before,
        "rows_after": log.read().count(),
    }
    warehouse[COMPACTIONS].append(
        warehouse.spark.range(1)
        .select(*map(F.lit, audit_record.values()))
        .toDF(*audit_record)
    )
