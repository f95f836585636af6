"""Operators on each subject's half-open spans ``[start_time, end_time)``, which must not be empty.

Like :mod:`pulselake.operators.running`, they partition by time slice. They avoid self-joins and range
joins against samples, so heavily overlapping spans cost no more than a sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import elapsed_micros, micros
from pulselake.operators.slices import SLICE_WIDTH, assign_time_slices
from pulselake.operators.sweep import sweep_batches
from pulselake.session import materialize


def merge_spans(
    spans_df: DataFrame,
    max_gap: timedelta,
    sum_cols: Sequence[str] = (),
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    Spans are first merged within the slice they start in. The remaining spans of a slice are more than
    ``max_gap`` apart, so the second, per-subject pass sees at most a few rows per slice.
    """
    sliced_df, _ = assign_time_slices(spans_df, ["subject_id"], width)
    return _merge_within_groups(
        _merge_within_groups(sliced_df, ["subject_id", "_slice"], max_gap, sum_cols),
        ["subject_id"],
        max_gap,
        sum_cols,
    )


def _merge_within_groups(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    time_window = Window.partitionBy(*keys).orderBy("start_time")
    max_prior_end = F.max("end_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "_opens", elapsed_micros(max_prior_end, "start_time") > micros(max_gap)
        )
        .withColumn("_number", F.count_if("_opens").over(time_window))
        .groupBy(*keys, "_number")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .select("subject_id", "start_time", "end_time", *sum_cols)
    )


def resolve_overlaps(
    spans_df: DataFrame, label_col: str, width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Split spans into disjoint segments, assigning each instant to the latest-starting span that covers it.

    Returns materialized segments with ``subject_id, start_time, end_time`` and the source span's
    ``span_start`` and ``label_col``. Start times must be unique per subject.
    """
    spans_df = materialize(
        spans_df.select(
            "subject_id", "start_time", "end_time", F.col(label_col).alias("_label")
        )
    )
    return materialize(
        _resolve_overlaps_by_slice(
            *assign_time_slices(spans_df, ["subject_id"], width)
        ).select(
            "subject_id",
            F.timestamp_micros("begins").alias("start_time"),
            F.timestamp_micros("ends").alias("end_time"),
            F.timestamp_micros("owner.started").alias("span_start"),
            F.col("owner._label").alias(label_col),
        )
    )


def _resolve_overlaps_by_slice(
    spans_df: DataFrame, slice_bounds_df: DataFrame
) -> DataFrame:
    """Resolve sliced spans into disjoint segments. A segment inside a slice has that slice as its ``group``.

    Tails that extend past their slice, and past every later span of that slice, are resolved first, per subject.
    They are then split only at ``slice_bounds_df``, so the row count scales with slice count, not span length.
    """
    start = F.unix_micros("start_time")
    end = F.unix_micros("end_time")
    slice_end = F.col("_slice_end")
    source_span = F.struct(start.alias("started"), "_label")
    heads_df = spans_df.select(
        "subject_id", "_slice", start, F.least(end, slice_end), source_span
    )
    later_spans_window = (
        Window.partitionBy("subject_id", "_slice")
        .orderBy(start.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tails_df = (
        spans_df.filter(end > slice_end)
        .withColumn(
            "_is_hidden", (end <= F.max(end).over(later_spans_window)).eqNullSafe(True)
        )
        .filter(~F.col("_is_hidden"))
        .select("subject_id", F.lit(0).cast("long"), slice_end, end, source_span)
    )
    return _resolve_overlaps_by_group(
        heads_df.union(
            _split_at_slice_bounds(
                slice_bounds_df, _resolve_overlaps_by_group(tails_df)
            )
        )
    )


def _resolve_overlaps_by_group(segments_df: DataFrame) -> DataFrame:
    """Resolve overlaps per group of (subject, group, start, end, source span) rows, preferring the latest span.

    Each segment is truncated at the start of the next, unless its cluster has a nested segment, after which
    the outer one resumes. Only those clusters leave the JVM for a Python worker.
    """
    segments_df = segments_df.toDF("subject_id", "group", "begins", "ends", "owner")
    time_window = Window.partitionBy("subject_id", "group").orderBy("owner.started")
    max_prior_end = F.max("ends").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_cols = {
        "opens": F.col("begins") >= max_prior_end,
        "is_inside": F.col("ends") < max_prior_end,
        "next": F.lead("begins").over(time_window),
    }
    cluster_window = Window.partitionBy("subject_id", "group", "cluster")
    flagged_df = (
        segments_df.withColumns(overlap_cols)
        .withColumn(
            "cluster",
            F.count_if("opens").over(
                time_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("is_nested", F.count_if("is_inside").over(cluster_window) > 0)
    )
    truncated_df = (
        flagged_df.filter(~F.col("is_nested"))
        .withColumn("ends", F.least("ends", "next"))
        .select(*segments_df.columns)
    )
    nested_df = flagged_df.filter("is_nested").select(*segments_df.columns)
    resolved_df = nested_df.sortWithinPartitions(
        "subject_id", "group", "owner.started"
    ).mapInArrow(sweep_batches, segments_df.schema)
    return truncated_df.filter(F.col("begins") < F.col("ends")).union(resolved_df)


def _split_at_slice_bounds(
    slice_bounds_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Split disjoint segments, whose spans started in earlier slices, at slice boundaries.

    Each output segment is grouped by the preceding boundary and starts there, since its span covers that boundary.
    """
    boundary = F.explode(F.array("_slice", "_slice_end")).alias("begins")
    events_df = (
        slice_bounds_df.select("subject_id", boundary, F.lit(True).alias("is_bound"))
        .unionByName(
            segments_df.withColumn("piece", F.struct("ends", "owner")),
            allowMissingColumns=True,
        )
        .repartition("subject_id")
        .groupBy("subject_id", "begins")
        .agg(F.max("piece").alias("piece"), F.max("is_bound").alias("is_bound"))
    )
    time_window = Window.partitionBy("subject_id").orderBy("begins")
    window_cols = {
        "group": F.max(F.when(F.col("is_bound"), F.col("begins"))).over(time_window),
        "piece": F.last("piece", ignorenulls=True).over(time_window),
        "next": F.lead("begins").over(time_window),
    }
    covered_df = events_df.withColumns(window_cols).filter(
        F.col("begins") < F.col("piece.ends")
    )
    return covered_df.select(
        "subject_id", "group", "group", F.least("piece.ends", "next"), "piece.owner"
    )


def match_covering_span(
    samples_df: DataFrame,
    spans_df: DataFrame,
    label_col: str,
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Return samples whose ``start_time`` falls in a span, with that span's ``span_start`` and ``label_col``.

    Where spans overlap, the latest-starting one takes precedence, so a sample appears at most once. Both
    inputs are read once and sliced together, so each resolved segment shares a slice with the samples it
    covers. Within a slice, each sample is matched to the most recently started segment (an as-of join).
    """
    spans_df = spans_df.select(
        "subject_id",
        "start_time",
        F.struct("end_time", F.col(label_col).alias("_label")).alias("_span"),
    )
    # Materialize the inputs separately so span-only stages do not rescan the much larger sample data.
    events_df = materialize(samples_df).unionByName(
        materialize(spans_df), allowMissingColumns=True
    )
    sliced_df, slice_bounds_df = assign_time_slices(events_df, ["subject_id"], width)
    is_sample = F.col("_span").isNull()
    sliced_spans_df = sliced_df.filter(~is_sample).select(
        "subject_id", "start_time", "_span.*", "_slice", "_slice_end"
    )
    segments_df = _resolve_overlaps_by_slice(sliced_spans_df, slice_bounds_df).select(
        "subject_id", "group", "begins", F.struct("ends", "owner")
    )

    time_window = Window.partitionBy("subject_id", "_slice").orderBy(
        "_at", F.col("_piece").isNull()
    )
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced_df.filter(is_sample)
        .select(*samples_df.columns, "_slice", F.unix_micros("start_time").alias("_at"))
        .unionByName(
            segments_df.toDF("subject_id", "_slice", "_at", "_piece"),
            allowMissingColumns=True,
        )
        .withColumn("_last", F.last("_piece", ignorenulls=True).over(running_window))
        .filter(F.col("_piece").isNull() & (F.col("_at") < F.col("_last.ends")))
        .select(
            *samples_df.columns,
            F.timestamp_micros("_last.owner.started").alias("span_start"),
            F.col("_last.owner._label").alias(label_col),
        )
    )
