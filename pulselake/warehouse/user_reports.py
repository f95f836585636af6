"""Materialize user-defined SQL as a table that each run refreshes incrementally for its window."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pulselake.periods import RunWindow
from pulselake.warehouse.layout import Warehouse
from pulselake.warehouse.table import Table, TableSpec
from pulselake.warehouse.views import run_windowed_sql

# Sentinel dates passed to the SQL in place of open bounds. Both are outside the epoch-nanosecond range.
_FULL_REFRESH_WINDOW = RunWindow.between("1600-01-01", "9999-12-31")


@dataclass(frozen=True)
class UserReport:
    """A report table at ``user_reports/<name>``, built by ``sql``, with a date or timestamp incremental ``key``."""

    name: str
    sql: str
    key: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(
                f"{self.name!r} is not a table name of letters, digits and underscores"
            )


def maintain_report(
    warehouse: Warehouse,
    report: UserReport,
    window: RunWindow,
    full_refresh: bool = False,
) -> Table:
    """Run the report's SQL for ``window`` and replace the existing rows whose key falls in that window.

    The first run creates the table from the query's schema. ``full_refresh`` also deletes all other rows.
    For a date key, the window is expanded to whole days. Result rows with a key outside the window are
    dropped, because a rerun could not replace them.
    """
    bounded_window = RunWindow(
        window.start or _FULL_REFRESH_WINDOW.start,
        window.end or _FULL_REFRESH_WINDOW.end,
    )
    tables = warehouse.layers_by_name()
    report_df = run_windowed_sql(warehouse.spark, report.sql, bounded_window, tables)
    table = warehouse[_infer_table_spec(report, report_df)]
    if not table.spec.time:
        bounded_window = bounded_window.whole_days()
        report_df = run_windowed_sql(
            warehouse.spark, report.sql, bounded_window, tables
        )
    if full_refresh:
        table.rebuild(report_df.filter(bounded_window.holds(table.spec.row_instant())))
    else:
        table.replace(report_df, bounded_window)
    return table


def _infer_table_spec(report: UserReport, report_df: DataFrame) -> TableSpec:
    table_name = f"user_reports/{report.name}"
    key_type = dict(report_df.dtypes).get(report.key)
    if key_type not in ("date", "timestamp"):
        raise ValueError(
            f"the SQL of {report.name} gives no date or timestamp column {report.key}"
        )
    schema_ddl = report_df.schema.toNullable().toDDL()
    if key_type == "date":
        return TableSpec(table_name, schema_ddl, day=report.key)
    return TableSpec(table_name, schema_ddl, day=f"{report.key}_day", time=report.key)
