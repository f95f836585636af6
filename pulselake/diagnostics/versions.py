"""Diagnostics for point revisions, version conflicts and overlapping intervals.

Rows are deduplicated before any window function runs, so a row that was loaded many times does not
skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.points import (
    amount,
    compute_metric_value,
    has_positive_duration,
    start_date,
)
from pulselake.functions.times import SECOND, elapsed_micros, micros
from pulselake.metrics import POINT_KEY, SERIES_KEY
from pulselake.operators.running import with_running_aggregates
from pulselake.operators.staging import deduplicate_by_key, get_point_versions

_EXTRACTION_KEY = (*POINT_KEY, "extracted_at")
_CONTENT_COLUMNS = ("end_time", "value")


def find_version_conflicts(raw: DataFrame) -> DataFrame:
    """Return points whose latest extraction has conflicting rows that only the tie-breaker resolves.

    Identical rows are pre-aggregated into counts before any shuffle, and the counts are then aggregated per point.
    """
    variant_counts = (
        raw.filter(F.col("start_time").isNotNull())
        .groupBy(*_EXTRACTION_KEY, *_CONTENT_COLUMNS)
        .count()
    )
    selected_variant = F.max(F.struct(*_CONTENT_COLUMNS))
    extractions = (
        variant_counts.repartition(*POINT_KEY)
        .groupBy(*_EXTRACTION_KEY)
        .agg(
            F.sum("count").alias("tied_rows"),
            F.count("*").alias("variants"),
            *(
                selected_variant[name].alias(f"kept_{name}")
                for name in _CONTENT_COLUMNS
            ),
        )
    )
    return deduplicate_by_key(extractions, POINT_KEY, ["extracted_at"]).filter(
        F.col("variants") > 1
    )


def history(raw: DataFrame) -> DataFrame:
    """Build each point's SCD Type 2 history, numbered from 1, with validity intervals and extraction counts."""
    point_window = Window.partitionBy(*POINT_KEY).orderBy("extracted_at")
    unbounded_window = point_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content = F.struct(*_CONTENT_COLUMNS)
    revision_cols = {
        "is_revision": ~content.eqNullSafe(F.lag(content).over(point_window)),
        "position": F.row_number().over(point_window),
        "past_last": F.count("*").over(unbounded_window) + 1,
    }
    return (
        get_point_versions(raw)
        .withColumns(revision_cols)
        .filter("is_revision")
        .select(
            *POINT_KEY,
            F.row_number().over(point_window).alias("version_no"),
            *_CONTENT_COLUMNS,
            F.col("extracted_at").alias("valid_from"),
            F.lead("extracted_at").over(point_window).alias("valid_to"),
            (
                F.coalesce(F.lead("position").over(point_window), "past_last")
                - F.col("position")
            ).alias("extractions"),
        )
    )


def compute_restatements(raw: DataFrame) -> DataFrame:
    """Compute each daily metric value as of every extraction that contains points for that day.

    Each version adds its amount and retracts the previous version's, so a running sum of the deltas
    gives every intermediate state without recomputing the day.
    """
    daily_key = ["subject_id", "date", "data_type"]
    window = Window.partitionBy(*POINT_KEY).orderBy("extracted_at")
    added = _build_reversible_measures(F.col("amount"))
    retracted = _build_reversible_measures(F.col("amount_before"))
    has_changed = ~F.col("amount").eqNullSafe(F.col("amount_before"))
    deltas = {
        name: F.when(has_changed, added[name] - retracted[name]) for name in added
    }
    deltas["points"] = (F.col("position") == 1).cast("int")
    running_window = (
        Window.partitionBy(*daily_key)
        .orderBy("extracted_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("total").cast("double") + F.when(
        F.col("outsized") > 0, F.col("outsized_total")
    ).otherwise(0)
    return (
        get_point_versions(raw)
        .select(*POINT_KEY, "extracted_at", amount().alias("amount"))
        .withColumns(
            {
                "amount_before": F.lag("amount").over(window),
                "position": F.row_number().over(window),
            }
        )
        .groupBy("subject_id", start_date(), "data_type", "extracted_at")
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
        .withColumns({name: F.sum(name).over(running_window) for name in deltas})
        .select(
            *daily_key,
            "extracted_at",
            "points",
            compute_metric_value(total, F.col("counted")).alias("metric_value"),
        )
    )


def _build_reversible_measures(value: Column) -> dict[str, Column]:
    """Express an amount's daily contribution as additive measures that cancel exactly when retracted.

    Amounts that overflow the decimal type are summed separately, so they leave no rounding error once corrected.
    """
    decimal_value = F.coalesce(value, F.lit(0.0)).try_cast("decimal(24, 12)")
    return {
        "counted": value.isNotNull().cast("int"),
        "total": F.coalesce(decimal_value, F.lit(0)),
        "outsized": decimal_value.isNull().cast("int"),
        "outsized_total": F.when(decimal_value.isNull(), value).otherwise(0.0),
    }


def overlaps(points: DataFrame) -> DataFrame:
    """Return current points that overlap an earlier point in the same series, with the overlap in seconds."""
    intervals = points.filter(has_positive_duration()).select(
        *POINT_KEY, "end_time", "value"
    )
    overlap_micros = elapsed_micros("start_time", F.least("end_time", "covered_until"))
    return (
        with_running_aggregates(
            intervals,
            SERIES_KEY,
            F.max,
            {"covered_until": F.col("end_time")},
            include_own=False,
        )
        .filter(F.col("covered_until") > F.col("start_time"))
        .withColumn("overlap_seconds", overlap_micros / micros(SECOND))
    )
