"""Warehouse table definitions, each declaring a schema, key, storage layout and quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake import schemas
from pulselake.metrics import POINT_KEY
from pulselake.operators.reports import daily_metrics, sleep_stage_hours, weekly_metrics
from pulselake.periods import ALL_TIME, Period
from pulselake.quality.rules import no_duplicate_records, non_negative, not_null
from pulselake.session import scratch_folder
from pulselake.sources.landing import LandingZone
from pulselake.warehouse.changes import TrackedLog
from pulselake.warehouse.table import Table, TableSpec

RAW = TableSpec(
    "raw", schemas.RAW_POINTS, "start_date", "start_time", cluster=("data_type",)
)

STAGING = TableSpec(
    "staging",
    "subject_id BIGINT, data_type STRING, start_time TIMESTAMP, end_time TIMESTAMP, "
    "duration_hours DOUBLE, value DOUBLE, extracted_at TIMESTAMP, sleep_stage STRING",
    "start_date",
    "start_time",
    key=POINT_KEY,
    cluster=("data_type",),
    rules=(
        not_null("data_type"),
        not_null("start_time"),
        not_null("end_time"),
        non_negative("duration_hours"),
        non_negative("value"),
        no_duplicate_records(POINT_KEY),
    ),
)

DAILY = TableSpec(
    "daily",
    "subject_id BIGINT, date DATE, data_type STRING, metric_value DOUBLE, points BIGINT",
    "date",
    key=("subject_id", "date", "data_type"),
    cluster=("data_type",),
    rules=(non_negative("metric_value"),),
)

WEEKLY = TableSpec(
    "weekly",
    "subject_id BIGINT, week_start DATE, data_type STRING, metric_value DOUBLE, days_with_data BIGINT",
    "week_start",
    key=("subject_id", "week_start", "data_type"),
    rules=(non_negative("metric_value"),),
)

SLEEP_STAGE_HOURS = TableSpec(
    "sleep_stages",
    "subject_id BIGINT, date DATE, sleep_stage STRING, duration_hours DOUBLE",
    "date",
    key=("subject_id", "date", "sleep_stage"),
)

REJECTED_POINTS = TableSpec(
    "rejected_points",
    "response_id BIGINT, point_index INT, subject_id BIGINT, source_id STRING, extracted_at TIMESTAMP, "
    "reason STRING, content STRING",
    "extracted_date",
    "extracted_at",
    key=("subject_id", "response_id", "point_index"),
)

# User-defined checks may have fractional values. These are truncated to integers and recorded in full in ``detail``.
CHECK_RESULTS = TableSpec(
    "check_results",
    "checked_at TIMESTAMP, period STRING, table_name STRING, check_name STRING, column_name STRING, "
    "observed BIGINT, expected BIGINT, passed BOOLEAN, blocking BOOLEAN, detail STRING",
    "checked_date",
    "checked_at",
)

# External inputs, for warehouses that retain them longer than their landing folders.
FEED_RESPONSES = TableSpec(
    "feed_responses", schemas.FEED_RESPONSES, "extracted_date", "extracted_at"
)
RUN_REQUESTS = TableSpec(
    "run_requests", schemas.RUN_REQUESTS, "requested_date", "requested_at"
)
SOURCE_CATALOGS = TableSpec(
    "source_catalogs", schemas.SOURCE_CATALOGS, "listed_date", "listed_at"
)
INPUT_TABLES = (FEED_RESPONSES, RUN_REQUESTS, SOURCE_CATALOGS)

# Maps each report table to the function that builds it from staged points.
REPORTS = {
    DAILY: daily_metrics,
    WEEKLY: weekly_metrics,
    SLEEP_STAGE_HOURS: sleep_stage_hours,
}

LAYERS = (RAW, STAGING, *REPORTS)


def expand_to_table_grain(period: Period, spec: TableSpec) -> Period:
    """Expand ``period`` to a report's daily or weekly grain. Return it unchanged for other tables."""
    if spec not in REPORTS:
        return period
    return period.whole_weeks() if spec == WEEKLY else period.whole_days()


class Warehouse:
    """The tables under one root folder, accessed by spec: ``warehouse[STAGING].read()``.

    Data fetched by the warehouse lands in ``responses`` and ``catalogs``, with one subfolder per run.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.responses = LandingZone(spark, f"{self.root}/responses")
        self.catalogs = LandingZone(
            spark, f"{self.root}/catalogs", schemas.SOURCE_CATALOGS
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        return (TrackedLog if spec == RAW else Table)(self.spark, self.root, spec)

    def progress_folder(self, job_name: str) -> str:
        """Return a job's checkpoint path. It is under the root so that it is copied or dropped with the tables."""
        return f"{self.root}/_progress/{job_name}"

    def layers_by_name(self, period: Period = ALL_TIME) -> dict[str, DataFrame]:
        """Map each layer's name to its rows for ``period``, including the partition column, for use in user SQL."""
        return {
            spec.name: self[spec].read(
                expand_to_table_grain(period, spec), with_day=True
            )
            for spec in LAYERS
        }
