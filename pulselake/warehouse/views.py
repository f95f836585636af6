"""Expose warehouse tables as named views for SQL queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pulselake.metrics import POINT_KEY, VERSION_ORDER
from pulselake.periods import RunWindow
from pulselake.warehouse.table import Table


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame under its name as a temporary view in its session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_windowed_sql(
    spark: SparkSession, sql: str, window: RunWindow, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a user's SQL over ``tables``, with ``:start_datetime`` and ``:end_datetime`` bound to ``window``.

    ``:start_date`` and ``:end_date`` give the enclosing half-open date range, for partition pruning.
    All four are bound as typed parameters rather than interpolated, so they reach the scan as literals.
    """
    if window.start is None or window.end is None:
        raise ValueError("SQL parameters need a window with both bounds")
    register_temp_views(tables)
    days = window.whole_days()
    params = {
        "start_datetime": window.start,
        "end_datetime": window.end,
        "start_date": days.start.date(),
        "end_date": days.end.date(),
    }
    return spark.sql(sql, args=params)


def create_current_points_view(
    raw_table: Table, name: str = "current_points", *, temporary: bool = True
) -> None:
    """Create a non-materialized view of the latest version of each point.

    A DataFrame-backed view would snapshot the file listing at creation. This view is defined in SQL
    over the table path, so every query sees newly appended data. It exposes the log's partition
    column so that filters on it can prune partitions. If ``temporary`` is false, the view is
    persisted in Spark's catalog and ``name`` may be qualified as ``database.view``.
    """
    raw_table.create()
    group_columns = ", ".join([*POINT_KEY, raw_table.spec.day])
    raw_table.spark.sql(f"""
        CREATE OR REPLACE {"TEMPORARY" if temporary else ""} VIEW {".".join(map(_quote_identifier, name.split(".")))} AS
        SELECT {", ".join(POINT_KEY)}, newest.*, CAST({raw_table.spec.day} AS DATE) AS {raw_table.spec.day}
        FROM (
            SELECT {group_columns}, max(struct({", ".join(VERSION_ORDER)})) AS newest
            FROM parquet.{_quote_identifier(raw_table.path)}
            WHERE start_time IS NOT NULL
            GROUP BY {group_columns}
        )
        """)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
