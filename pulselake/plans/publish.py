"""A stricter daily report that quarantines invalid points and is validated before publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.points import metric_value, start_date
from pulselake.periods import ALL_TIME, Period
from pulselake.quality.rules import (
    check_table,
    no_duplicate_records,
    non_negative,
    require_passed,
)
from pulselake.session import materialize
from pulselake.warehouse.layout import DAILY, STAGING, Warehouse
from pulselake.warehouse.table import Table, TableSpec

QUARANTINE = TableSpec(
    "quarantined_points",
    f"{STAGING.columns}, failed_checks ARRAY<STRING>",
    STAGING.day,
    STAGING.time,
)

CHECKED_DAILY = TableSpec(
    "checked_daily",
    "subject_id BIGINT, date DATE, data_type STRING, metric_value DOUBLE, "
    "passed_points BIGINT, quarantined_points BIGINT",
    DAILY.day,
    key=DAILY.key,
    rules=(no_duplicate_records(DAILY.key), non_negative("metric_value")),
)


def _failed_checks() -> list[Column]:
    """Return one column per row-level staging check: the check name if the row fails it, otherwise null."""
    return [
        F.when(F.col("end_time").isNull(), "not_null:end_time"),
        F.when(F.col("duration_hours") < 0, "non_negative:duration_hours"),
        F.when(F.col("value") < 0, "non_negative:value"),
    ]


def publish_checked_daily(
    warehouse: Warehouse, staged: DataFrame, period: Period = ALL_TIME
) -> None:
    """Quarantine the ``staged`` points that fail a check and publish the daily report from the valid points."""
    days = period.whole_days()
    staged = staged.filter(days.holds(F.col("start_time")))
    is_valid = F.coalesce(*_failed_checks()).isNull()
    invalid_points = staged.filter(~is_valid).withColumn(
        "failed_checks", F.array_compact(F.array(*_failed_checks()))
    )
    report = staged.groupBy("subject_id", start_date(), "data_type").agg(
        metric_value(only=is_valid).alias("metric_value"),
        F.count_if(is_valid).alias("passed_points"),
        F.count_if(~is_valid).alias("quarantined_points"),
    )
    warehouse[QUARANTINE].replace(invalid_points, days)
    publish(warehouse[CHECKED_DAILY], report, days)


def publish(table: Table, df: DataFrame, period: Period) -> None:
    """Overwrite ``period`` with ``df`` if it passes the table's rules; otherwise raise without writing."""
    candidate = materialize(df)
    require_passed(check_table(table.spec.name, candidate, table.spec.rules))
    table.replace(candidate, period)
