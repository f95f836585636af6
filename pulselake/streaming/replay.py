"""Replay stored rows through a streaming job to test it on historical data or backfill its tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulselake import schemas
from pulselake.sources.landing import LandingZone
from pulselake.streaming.runner import run_available_now
from pulselake.warehouse.layout import Warehouse

Job = Callable[[DataFrame, Warehouse], DataStreamWriter]

NUM_DELIVERIES = 3


def deliveries(df: DataFrame, num_batches: int = NUM_DELIVERIES) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` chronological batches covering equal intervals of extraction time."""
    extracted_at = F.col("extracted_at")
    min_micros, max_micros = (
        df.agg(F.unix_micros(F.min(extracted_at)), F.unix_micros(F.max(extracted_at)))
        .fillna(0)
        .first()
    )
    boundaries = (
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * i // num_batches)
        )
        for i in range(num_batches + 1)
    )
    return [
        df.filter((extracted_at >= start) & (extracted_at < end))
        for start, end in pairwise(boundaries)
    ]


def replay_raw(
    batches: Iterable[DataFrame], warehouse: Warehouse, job: Job
) -> Warehouse:
    """Land each raw log batch as Parquet files, restarting ``job`` from its checkpoint after each write."""
    landing_path = f"{warehouse.root}/landing"
    for batch in batches:
        batch.write.mode("append").parquet(landing_path)
        run_available_now(
            job(
                warehouse.spark.readStream.schema(schemas.RAW_POINTS).parquet(
                    landing_path
                ),
                warehouse,
            )
        )
    return warehouse


def replay_responses(
    batches: Iterable[DataFrame], warehouse: Warehouse, job: Job
) -> Warehouse:
    """Land each response batch as JSON files, restarting ``job`` from its checkpoint after each write."""
    landing = LandingZone(warehouse.spark, f"{warehouse.root}/landing")
    for batch in batches:
        run_available_now(job(landing.land(batch).stream(), warehouse))
    return warehouse
