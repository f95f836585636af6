"""Incremental refresh from newly appended raw rows, regardless of their arrival delay or event time."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import week_start
from pulselake.operators.frames import collect_distinct_days
from pulselake.operators.skew import join_lookup
from pulselake.operators.staging import staged_points
from pulselake.periods import DaySet
from pulselake.plans.refresh import CHECKED_TABLES, record_checks
from pulselake.session import bounded_tasks, materialize, run_concurrently
from pulselake.warehouse.layout import (
    RAW,
    REPORTS,
    STAGING,
    WEEKLY,
    Warehouse,
    expand_to_table_grain,
)
from pulselake.warehouse.table import Table


def refresh_changed(warehouse: Warehouse) -> DataFrame:
    """Recompute each subject's days and weeks with rows appended since the last run. Return the check results.

    Other subjects' rows in those partitions are copied to the new files unchanged. If the job is interrupted,
    the changes remain pending and a rerun completes the refresh.
    """
    with warehouse[RAW].pending_changes() as pending:
        changes = materialize(pending)
        days = collect_distinct_days(changes, F.col(RAW.day))
        if days:
            recompute = partial(_recompute_changed_subjects, changes, days)
            staging = warehouse[STAGING]
            report_jobs = (
                partial(recompute, staging, warehouse[spec], derive)
                for spec, derive in REPORTS.items()
            )
            with bounded_tasks(warehouse[RAW].read(days)):
                recompute(warehouse[RAW], staging, staged_points)
                run_concurrently(warehouse.spark, *report_jobs)
        return record_checks(warehouse, CHECKED_TABLES, days)


def _recompute_changed_subjects(
    changes: DataFrame,
    days: DaySet,
    source: Table,
    target: Table,
    derive: Callable[[DataFrame], DataFrame],
) -> None:
    def to_bucket(day: Column) -> Column:
        return week_start(day) if target.spec == WEEKLY else day

    changed_keys = changes.select(
        "subject_id",
        to_bucket(F.col(RAW.day)).alias("_bucket"),
        F.lit(True).alias("_touched"),
    )
    period = expand_to_table_grain(days, target.spec)

    def read_with_change_flag(table: Table) -> DataFrame:
        df = table.read_for_update(period).withColumn(
            "_bucket", to_bucket(table.spec.row_day())
        )
        return join_lookup(df, changed_keys.distinct(), "subject_id", "_bucket")

    recomputed = target.spread(derive(read_with_change_flag(source).filter("_touched")))
    target.rewrite_days(
        period,
        recomputed,
        read_with_change_flag(target).filter(F.col("_touched").isNull()),
    )
