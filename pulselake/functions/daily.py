"""Window helpers for daily metrics.

The input has one row per day, so a subject's full history is at most a few thousand rows, regardless
of the number of underlying points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def trailing_days_window(keys: Sequence[str], days: int) -> WindowSpec:
    """Return a window over the ``days`` calendar days ending on the row's ``date``. Missing days are not filled."""
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    )


def days_before(keys: Sequence[str], days: int) -> WindowSpec:
    """Return a window over the ``days`` calendar days before the row's ``date``."""
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    )


def centered_days_window(keys: Sequence[str], days: int) -> WindowSpec:
    """Return a window over the row's ``date`` and the ``days`` calendar days on either side."""
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-days, days)
    )


def consecutive_days_group_id(keys: Sequence[str]) -> Column:
    """Return a gaps-and-islands group ID: date minus row number, which is constant across consecutive dates."""
    return F.unix_date("date") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("date")
    )
