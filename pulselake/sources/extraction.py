"""Call the API for many accounts in parallel on the executors, using a caller-supplied function."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.session import scratch_folder, register_pickle_by_value
from pulselake.sources.feeds import Feed
from pulselake.sources.folders import Folder
from pulselake.sources.landing import LandingZone
from pulselake.sources.requests import is_valid, plan_requests, split_ranges

register_pickle_by_value(__name__)

Fetch = Callable[[int, str, str], str | None]
"""``fetch(subject_id, source_id, range_id)`` returns the API response body.

The callable owns the credentials and HTTP client. It must be picklable and read-only, because task
retries call it again. API errors, such as a revoked token, are returned as normal response bodies.
``OSError`` is treated as a network failure and retried; any other exception fails the job.
"""

ListSources = Callable[[int], str | None]
"""``list_sources(subject_id)`` returns the catalog response body, with the same contract as :data:`Fetch`."""

# Response bodies can be several megabytes, so keep batches small to limit task memory.
_CALLS_PER_BATCH = 64


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, batching and retry settings for API calls.

    ``connections`` limits concurrent calls (default: one per core). ``days_per_call`` limits the date
    range of a call (default: the full request window). Each call is tried up to ``attempts`` times,
    with a backoff that starts at ``pause_seconds`` and doubles on each retry. ``calls_per_task`` is
    an approximate cap on calls per task, which bounds the work repeated after executor loss.
    """

    connections: int | None = None
    days_per_call: int | None = None
    attempts: int = 3
    pause_seconds: float = 1.0
    calls_per_task: int = 2000


DEFAULT_POLICY = CallPolicy()


def extract(
    requests_df: DataFrame,
    feeds: Sequence[Feed],
    fetch: Fetch,
    landing: LandingZone,
    policy: CallPolicy = DEFAULT_POLICY,
) -> None:
    """Fetch every feed and range for the valid requests and write the responses to the landing zone.

    Work is partitioned by call so that accounts with many requests do not cause task skew.
    """
    planned_df = plan_requests(requests_df, feeds).filter(is_valid())
    if policy.days_per_call:
        planned_df = split_ranges(planned_df, policy.days_per_call)
    calls_df = planned_df.select(
        F.xxhash64("request_id", "source_id", "range_id").alias("response_id"),
        "subject_id",
        "source_id",
        "range_id",
        F.col("requested_at").alias("extracted_at"),
        "request_id",
    )
    for batch_df in _batch_calls(calls_df, policy):
        landing.land(
            _with_response_bodies(
                batch_df, fetch, ["subject_id", "source_id", "range_id"], policy
            )
        )


def extract_catalogs(
    subjects_df: DataFrame,
    list_sources: ListSources,
    landing: LandingZone,
    policy: CallPolicy = DEFAULT_POLICY,
) -> None:
    """Fetch each subject's current source catalog and write it to the landing zone."""
    now = F.lit(datetime.now(UTC))
    calls_df = subjects_df.select(
        F.xxhash64("subject_id", now).alias("listing_id"),
        "subject_id",
        now.alias("listed_at"),
    )
    for batch_df in _batch_calls(calls_df, policy):
        landing.land(
            _with_response_bodies(batch_df, list_sources, ["subject_id"], policy)
        )


def _batch_calls(calls_df: DataFrame, policy: CallPolicy) -> Iterator[DataFrame]:
    """Yield batches of calls, repartitioned according to the call count.

    Spark runs as many tasks as it can at once, so the connection limit is enforced with sequential batches.
    """
    spark = calls_df.sparkSession
    num_tasks = math.ceil(calls_df.count() / policy.calls_per_task)
    if policy.connections is None or num_tasks <= policy.connections:
        yield calls_df.repartition(
            max(num_tasks, policy.connections or spark.sparkContext.defaultParallelism),
            *calls_df.columns,
        )
        return
    scratch_dir = scratch_folder(spark, "calls")
    batch_id = F.pmod(
        F.xxhash64(*calls_df.columns), math.ceil(num_tasks / policy.connections)
    )
    calls_df.withColumn("wave", batch_id).repartition("wave").write.partitionBy(
        "wave"
    ).parquet(scratch_dir)
    for partition_name in Folder(spark, scratch_dir).names():
        batch_df = spark.read.schema(calls_df.schema).parquet(
            f"{scratch_dir}/{partition_name}"
        )
        yield batch_df.repartition(policy.connections, *calls_df.columns)


def _with_response_bodies(
    calls_df: DataFrame,
    fetch: Callable[..., str | None],
    arg_columns: list[str],
    policy: CallPolicy,
) -> DataFrame:
    """Add a ``body`` column by calling ``fetch`` with each row's ``arg_columns`` values."""
    retry_args = policy.attempts, policy.pause_seconds

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _CALLS_PER_BATCH):
                chunk = batch.slice(offset, _CALLS_PER_BATCH)
                rows = zip(*chunk.select(arg_columns).to_pydict().values())
                bodies = [
                    _fetch_with_retries(fetch, args, *retry_args) for args in rows
                ]
                yield chunk.append_column("body", pa.array(bodies, pa.string()))

    return calls_df.mapInArrow(
        fetch_partition, f"{calls_df.schema.toDDL()}, body STRING"
    )


def _fetch_with_retries(
    fetch: Callable[..., str | None], args: tuple, attempts: int, backoff_seconds: float
) -> str | None:
    """Fetch one response body, retrying network errors with exponential backoff.

    If all attempts fail, return an error body instead of raising so that other accounts are unaffected.
    """
    try:
        return fetch(*args)
    except OSError as error:
        if attempts <= 1:
            return json.dumps(
                {"error": {"code": error.errno or 0, "message": type(error).__name__}}
            )
    time.sleep(backoff_seconds)
    return _fetch_with_retries(fetch, args, attempts - 1, 2 * backoff_seconds)
