"""Delete all rows for the given accounts from the warehouse tables and keep an audit trail."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import collect_distinct_days, union_by_name
from pulselake.operators.skew import join_lookup
from pulselake.periods import ALL_TIME
from pulselake.session import materialize, run_concurrently
from pulselake.warehouse.layout import INPUT_TABLES, LAYERS, REJECTED_POINTS, Warehouse
from pulselake.warehouse.table import Table, TableSpec

PERSONAL_TABLES = (*INPUT_TABLES, *LAYERS, REJECTED_POINTS)

ERASURES = TableSpec(
    "erasures",
    "erased_at TIMESTAMP, table_name STRING, subject_id BIGINT, erased BOOLEAN, rows_before BIGINT, rows_after BIGINT",
    "erased_date",
    "erased_at",
)

_COUNT_KEY = ["table_name", "subject_id"]


def erase_accounts(
    warehouse: Warehouse,
    accounts: DataFrame,
    specs: Sequence[TableSpec] = PERSONAL_TABLES,
) -> DataFrame:
    """Delete rows whose ``subject_id`` is in ``accounts`` by rewriting the affected day partitions of ``specs``.

    Records and returns ``rows_before`` and ``rows_after`` per account and table; the latter is read back after the
    rewrite. Each partition is replaced as a unit, so an interrupted erasure loses no unrelated rows and can be
    completed by rerunning it. Landing directories are not tables and are not modified; set a retention policy on them.
    """
    tables = [warehouse[spec] for spec in specs]
    closed = materialize(
        accounts.select("subject_id", F.lit(True).alias("erased")).distinct()
    )
    by_day = materialize(
        union_by_name(map(_count_rows_by_day, tables))
        .join(closed, "subject_id", "left")
        .fillna({"erased": False})
    )
    run_concurrently(
        warehouse.spark,
        *(partial(_erase_from, table, closed, by_day) for table in tables),
    )

    counts_before = by_day.groupBy(*_COUNT_KEY, "erased").agg(
        F.sum("count").alias("rows_before")
    )
    counts_after = (
        union_by_name(map(_count_rows_by_day, tables))
        .groupBy(*_COUNT_KEY)
        .agg(F.sum("count").alias("rows_after"))
    )
    counts = materialize(
        counts_before.join(counts_after, _COUNT_KEY, "left").fillna({"rows_after": 0})
    )
    warehouse[ERASURES].append(counts.withColumn("erased_at", F.lit(datetime.now(UTC))))
    return counts


def _count_rows_by_day(table: Table) -> DataFrame:
    df = table.read_for_update(with_day=True).withColumn(
        "table_name", F.lit(table.spec.name)
    )
    return df.groupBy(*_COUNT_KEY, F.col(table.spec.day).alias("day")).count()


def _erase_from(table: Table, closed: DataFrame, by_day: DataFrame) -> None:
    affected_days = by_day.filter(
        F.col("erased") & (F.col("table_name") == table.spec.name)
    )
    has_null_day = not affected_days.filter(F.col("day").isNull()).isEmpty()
    period = (
        ALL_TIME if has_null_day else collect_distinct_days(affected_days, F.col("day"))
    )
    if period:
        flagged_rows = join_lookup(table.read_for_update(period), closed, "subject_id")
        table.rewrite_days(
            period, flagged_rows.filter(F.col("erased").isNull()), undated=has_null_day
        )
