"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import MICROSECOND
from pulselake.periods import DaySet, Moment, to_instant

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def collect_distinct_days(df: DataFrame, date_col: Column) -> DaySet:
    """Collect the distinct non-null dates to the driver. The result is small, with one value per calendar day."""
    return DaySet(
        frozenset(day for (day,) in df.select(date_col).dropna().distinct().collect())
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return the maximum of a timestamp column, or the epoch if it has no non-null values."""
    return EPOCH + (df.agg(F.unix_micros(F.max(column))).first()[0] or 0) * MICROSECOND


def split_by_extraction(df: DataFrame, cutoff: Moment) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows extracted before ``cutoff`` and rows extracted at or after it."""
    is_before_cutoff = F.col("extracted_at") < F.lit(to_instant(cutoff))
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
