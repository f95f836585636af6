"""End-to-end jobs that fetch from the API, land the responses and load them through every layer.

Each run's responses are retained in a subfolder of the warehouse's ``responses`` for inspection or replay.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.diagnostics.arrival import gaps
from pulselake.periods import RunWindow
from pulselake.plans.ingest import ingest
from pulselake.plans.refresh import load, refresh
from pulselake.plans.runs import Run, run_step_once
from pulselake.quality.audits import SqlCheck
from pulselake.sources.extraction import (
    DEFAULT_POLICY,
    CallPolicy,
    Fetch,
    ListSources,
    extract,
    extract_catalogs,
)
from pulselake.sources.feeds import Feed, filter_feeds_by_metrics
from pulselake.sources.requests import build_run_requests
from pulselake.warehouse.layout import RAW, Warehouse


def sync(
    warehouse: Warehouse,
    subjects: DataFrame,
    feeds: Sequence[Feed],
    fetch: Fetch,
    run: Run,
    *,
    policy: CallPolicy = DEFAULT_POLICY,
    strict: bool = False,
    checks: Sequence[SqlCheck] = (),
) -> DataFrame:
    """Fetch and load the whole days covered by ``run`` for all ``subjects``. Return the recorded check results."""
    days = run.period.whole_days()
    now = datetime.now(UTC)
    if not (isinstance(days, RunWindow) and days.start and days.end):
        raise ValueError("the service can only be asked for a window with both bounds")
    metrics = F.lit(
        [feed.data_type for feed in filter_feeds_by_metrics(feeds, run.metrics)]
    )
    requests = build_run_requests(
        subjects, F.lit(days.start.date()), F.lit(days.end.date()), metrics, now
    )
    landing = warehouse.responses.subfolder(run.key or _folder_name(now))
    run_step_once(
        warehouse,
        run,
        "landing",
        lambda: extract(requests, feeds, fetch, landing, policy),
    )
    return load(warehouse, landing.read(), feeds, run, strict=strict, checks=checks)


def backfill_gaps(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    fetch: Fetch,
    window: RunWindow,
    *,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Refetch only the missing days in ``window`` for each account and metric. Return the recorded check results.

    This captures data from devices that synced too late for the lookback run, with far fewer API calls than a
    longer lookback. Only days that receive new points are refreshed.
    """
    now = datetime.now(UTC)
    missing_ranges = gaps(
        warehouse[RAW].read(window.whole_days()),
        window,
        [feed.data_type for feed in feeds],
    )
    requests = build_run_requests(
        missing_ranges, F.col("gap_start"), F.col("gap_end"), F.array("data_type"), now
    )
    landing = warehouse.responses.subfolder(_folder_name(now))
    extract(requests, feeds, fetch, landing, policy)
    return refresh(warehouse, Run(ingest(warehouse, landing.read(), feeds)))


def sync_catalogs(
    warehouse: Warehouse,
    subjects: DataFrame,
    list_sources: ListSources,
    *,
    policy: CallPolicy = DEFAULT_POLICY,
) -> None:
    """Snapshot the feeds currently available for each of ``subjects``, for use in diagnostics."""
    extract_catalogs(
        subjects,
        list_sources,
        warehouse.catalogs.subfolder(_folder_name(datetime.now(UTC))),
        policy,
    )


def _folder_name(started_at: datetime) -> str:
    return f"{started_at:%Y%m%dT%H%M%S%f}"
