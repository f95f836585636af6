"""Shared helpers for streaming jobs. Each job returns a writer so the caller can choose the trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pulselake.warehouse.layout import Warehouse


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per micro-batch, checkpointed in the warehouse under ``job_name``."""
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.progress_folder(job_name)
    )
    return writer.foreachBatch(lambda batch, _: process_batch(batch))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
