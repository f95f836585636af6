"""Point predicates and metric expressions over ``data_type``, ``start_time``, ``end_time`` and ``value``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.functions.times import elapsed_minutes, utc_date
from pulselake.metrics import (
    HEART_RATE,
    EARLIEST_RECORD_TIME,
    SLEEP,
    SLEEP_STAGES,
    UNKNOWN_STAGE,
)


def is_metric(name: str) -> Column:
    return F.col("data_type") == name


def is_any_metric(names: Collection[str]) -> Column:
    return F.col("data_type").isin(list(names))


def has_positive_duration() -> Column:
    """Check whether a point ends after it starts."""
    return F.col("end_time") > F.col("start_time")


def is_sleep_segment() -> Column:
    """Check whether a point is a sleep segment with a positive duration."""
    return is_metric(SLEEP) & has_positive_duration()


def is_valid_heart_rate() -> Column:
    """Check whether a point is a valid heart-rate reading. Sensors report zero or less when they lose contact."""
    return is_metric(HEART_RATE) & (F.col("value") > 0)


def has_plausible_start_time() -> Column:
    """Check whether a point starts between ``EARLIEST_RECORD_TIME`` and its extraction. Reset devices fail this."""
    return F.col("start_time").between(
        F.lit(EARLIEST_RECORD_TIME), F.col("extracted_at")
    )


def start_date() -> Column:
    """Return the UTC date of ``start_time``, aliased as ``date``."""
    return utc_date("start_time").alias("date")


def sleep_stage() -> Column:
    """Map a sleep point's code to its stage name, or to null for unknown codes and other metrics."""
    stages = F.create_map(
        *(
            F.lit(part)
            for code, name in SLEEP_STAGES.items()
            for part in (float(code), name)
        )
    )
    return F.when(is_metric(SLEEP), F.try_element_at(stages, F.col("value")))


def stage_or_unknown() -> Column:
    """Return :func:`sleep_stage` with nulls replaced by ``UNKNOWN_STAGE``, aliased as ``sleep_stage``."""
    return F.coalesce(sleep_stage(), F.lit(UNKNOWN_STAGE)).alias("sleep_stage")


def stage_minutes(stage: str) -> Column:
    """Return a sleep point's duration in whole minutes if it is in ``stage``, otherwise 0."""
    return F.coalesce(F.when(stage_or_unknown() == stage, elapsed_minutes()), F.lit(0))


def amount() -> Column:
    """Return the amount to aggregate: ``value``, or the duration in minutes for sleep, whose value is a stage code."""
    return F.when(is_metric(SLEEP), elapsed_minutes().cast("double")).otherwise(
        F.col("value")
    )


def compute_metric_value(total: Column, count: Column) -> Column:
    """Compute a metric value from the sum and count of its non-null amounts.

    Heart rate is a mean, sleep is in hours, and steps and all other metrics are sums. Sleep is
    summed in whole minutes and divided once, so the result does not depend on row order.
    """
    divisor = (
        F.when(is_metric(HEART_RATE), count).when(is_metric(SLEEP), 60).otherwise(1)
    )
    return F.when(count > 0, total / divisor)


def metric_value(only: Column | None = None) -> Column:
    """Aggregate a group of one ``data_type`` with :func:`compute_metric_value`, optionally filtered by ``only``."""
    amounts = amount() if only is None else F.when(only, amount())
    return compute_metric_value(F.sum(amounts), F.count(amounts))
