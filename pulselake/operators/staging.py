"""Deduplicate the raw log, which holds every extraction of a point, to one current row per point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.points import sleep_stage
from pulselake.functions.times import duration_hours
from pulselake.metrics import POINT_KEY, VERSION_ORDER
from pulselake.periods import ALL_TIME, Period


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_cols`` for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic across task retries. Using an aggregate
    allows map-side reduction: each task shuffles one row per key, regardless of the number of duplicates.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *tiebreak_cols)).alias("greatest")
    )
    return deduplicated_df.select(*keys, "greatest.*").select(*df.columns)


def get_point_versions(raw: DataFrame) -> DataFrame:
    """Return one row per point and extraction: the version that was current as of that extraction."""
    return deduplicate_by_key(
        raw.filter(F.col("start_time").isNotNull()),
        [*POINT_KEY, "extracted_at"],
        VERSION_ORDER[1:],
    )


def repartition_by_time_range(raw: DataFrame) -> DataFrame:
    """Range-partition ``raw`` evenly by metric and time, co-locating all versions of a point.

    Deduplicating and writing by day then need no further shuffle. Duplicates are not reduced map-side, so use
    this only on data without a hot key. The input is scanned twice, first to sample the range boundaries.
    """
    return raw.repartitionByRange("data_type", "start_time", "subject_id")


def current_points(raw: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the latest version of each point that starts in ``period``."""
    versions_df = raw.filter(period.holds(F.col("start_time")))
    return deduplicate_by_key(
        versions_df.select(*POINT_KEY, "end_time", "value", "extracted_at"),
        POINT_KEY,
        VERSION_ORDER,
    )


def staged_points(raw: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Build the staging table rows: current points with their duration and sleep stage."""
    return current_points(raw, period).select(
        *POINT_KEY,
        "end_time",
        duration_hours().alias("duration_hours"),
        "value",
        "extracted_at",
        sleep_stage().alias("sleep_stage"),
    )
