"""Idempotent key-based table updates. Each reads only the date partitions affected by the incoming rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.operators.frames import collect_distinct_days
from pulselake.periods import DaySet
from pulselake.session import cached
from pulselake.warehouse.table import Table


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left anti join ``df`` with ``keys_df`` on all columns of ``keys_df``, using null-safe equality."""
    aliased_keys_df = keys_df.toDF(*(f"_{name}" for name in keys_df.columns))
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys_df.columns
    ]
    return df.join(aliased_keys_df, join_conditions, "left_anti")


def replace_keys(
    table: Table, keys_df: DataFrame, source_df: DataFrame, days: DaySet
) -> None:
    """Delete rows matching ``keys_df`` from the partitions for ``days``, then insert ``source_df``.

    ``keys_df`` may contain any of the table's columns, including the partition column.
    """
    if days:
        target_df = table.read_for_update(days, with_day=True)
        columns = table.schema.names
        updated_df = (
            anti_join_keys(target_df, keys_df)
            .select(*columns)
            .union(source_df.select(*columns))
        )
        table.rewrite_days(days, table.spread(updated_df))


def delete_insert(table: Table, source_df: DataFrame, on: Sequence[str]) -> None:
    """Delete rows whose partition date and ``on`` columns match a source row, then insert ``source_df``."""
    day_col = table.spec.day
    with cached(source_df.withColumn(day_col, table.spec.row_day())) as df:
        replace_keys(
            table,
            df.select(*dict.fromkeys([*on, day_col])).distinct(),
            df,
            collect_distinct_days(df, F.col(day_col)),
        )


def insert_missing(table: Table, source_df: DataFrame) -> None:
    """Deduplicate ``source_df`` and append the rows with new keys. Rows that share a key must be identical.

    ``source_df`` is evaluated twice, so callers should cache it if it is expensive to compute.
    """
    if days := collect_distinct_days(source_df, table.spec.row_day()):
        distinct_df = source_df.select(*table.schema.names).distinct()
        table.append(
            anti_join_keys(
                distinct_df, table.read_for_update(days).select(*table.spec.key)
            )
        )


def merge(table: Table, source_df: DataFrame, newer_by: Sequence[str]) -> None:
    """Upsert ``source_df``, updating an existing row only if the source row has greater ``newer_by`` values.

    ``source_df`` must have one row per key, so each key has at most two candidate rows. If the table has a
    ``merge_action`` column, rows in the rewritten partitions are marked ``inserted``, ``updated`` or ``kept``.
    """
    with cached(source_df):
        days = collect_distinct_days(source_df, table.spec.row_day())
        target_df = (
            table.read_for_update(days)
            .select(*source_df.columns)
            .withColumn("_stored", F.lit(True))
        )
        combined_df = target_df.unionByName(
            source_df.withColumn("_stored", F.lit(False))
        )
        table.rewrite_days(
            days,
            table.spread(_get_latest_per_key(combined_df, table.spec.key, newer_by)),
        )


def _get_latest_per_key(
    combined_df: DataFrame, key_columns: Sequence[str], newer_by: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(*key_columns).orderBy(
        *map(F.desc, [*newer_by, "_stored"])
    )
    is_matched = F.lead("_stored").over(key_window).isNotNull()
    action = (
        F.when(F.col("_stored"), "kept")
        .when(is_matched, "updated")
        .otherwise("inserted")
    )
    ranked_df = combined_df.withColumns(
        {"merge_action": action, "_place": F.row_number().over(key_window)}
    )
    return ranked_df.filter(F.col("_place") == 1)
