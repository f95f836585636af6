"""Predefined data quality checks for the exported tables in ``data_dir`` and their downstream layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pulselake.metrics import DEFAULT_METRICS, POINT_KEY
from pulselake.operators.frames import union_by_name
from pulselake.plans.refresh import (
    CHECKED_REPORTS,
    check_warehouse,
    refresh_reports,
    refresh_staging,
)
from pulselake.plans.runs import Run
from pulselake.quality.audits import (
    SqlCheck,
    check_key,
    run_sql_checks,
    summarize_table,
)
from pulselake.quality.rules import (
    Rule,
    accepted_values,
    check_tables,
    not_null,
    positive,
    unique,
)
from pulselake.session import bounded_tasks, materialize
from pulselake.sources.dataset import Dataset
from pulselake.warehouse.layout import STAGING, Warehouse

INPUT_RULES = {
    "raw_points": (
        not_null("start_time"),
        not_null("end_time"),
        positive("value"),
        accepted_values("data_type", DEFAULT_METRICS),
    ),
    "feed_responses": (unique("response_id"), not_null("body")),
    "subjects": (unique("subject_id"), not_null("time_zone")),
}

PLAUSIBILITY_CHECKS = (
    SqlCheck(
        "no_duplicate_records",
        "SELECT count(*) - count(DISTINCT subject_id, data_type, start_time) FROM staging",
    ),
    SqlCheck(
        "no_repeated_raw_rows",
        "SELECT coalesce(sum(copies - 1), 0) FROM (SELECT *, count(*) AS copies FROM raw GROUP BY ALL)",
    ),
    SqlCheck(
        "no_future_points", "SELECT count_if(start_time > extracted_at) FROM staging"
    ),
    SqlCheck(
        "known_subjects",
        """
        SELECT count_if(subjects.subject_id IS NULL)
        FROM (SELECT DISTINCT subject_id FROM raw) AS seen
        LEFT JOIN subjects ON subjects.subject_id = seen.subject_id
        """,
    ),
    SqlCheck(
        "sleep_within_a_day",
        """
        SELECT count_if(minutes > 1440)
        FROM (
            SELECT sum(rint(60 * duration_hours)) AS minutes
            FROM staging
            WHERE data_type = 'sleep'
            GROUP BY subject_id, floor(unix_seconds(start_time) / 86400)
        )
        """,
    ),
)


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight warehouse checks, building the tables first if ``data_dir`` is not a warehouse."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse[STAGING].exists():
        warehouse = Warehouse.scratch(spark)
        refresh_staging(warehouse, Run(), Dataset(spark, data_dir).raw_points())
        refresh_reports(warehouse, Run(), CHECKED_REPORTS)
    with bounded_tasks(warehouse[STAGING].read()):
        return materialize(check_warehouse(warehouse))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each layer's primary key for duplicates and nulls, using ``POINT_KEY`` for the raw log."""
    layers = Dataset(spark, data_dir).layers()
    return union_by_name(
        check_key(spec.name, df, spec.key or POINT_KEY) for spec, df in layers.items()
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of every layer, from the raw log to the reports."""
    layers = Dataset(spark, data_dir).layers()
    return union_by_name(
        summarize_table(spec.name, df, spec.row_day()) for spec, df in layers.items()
    )


def custom_sql_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[SqlCheck] = PLAUSIBILITY_CHECKS
) -> DataFrame:
    """Run scalar SQL ``checks`` against ``raw``, ``staging``, ``subjects`` and the report tables."""
    dataset = Dataset(spark, data_dir)
    tables = {spec.name: df for spec, df in dataset.layers().items()} | {
        "subjects": dataset.subjects()
    }
    return run_sql_checks(spark, tables, checks)


def column_rule_checks(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Sequence[Rule]] = INPUT_RULES,
) -> DataFrame:
    """Validate ``raw_points``, ``feed_responses`` and ``subjects`` against their column ``rules``."""
    dataset = Dataset(spark, data_dir)
    tables = {
        "raw_points": dataset.raw_points(),
        "feed_responses": dataset.feed_responses(),
        "subjects": dataset.subjects(),
    }
    return check_tables(tables, rules)
