"""Running aggregates over time series of any size.

A plain window would sort an entire series in one task. Instead, each series is split into time slices:
a small window over the per-slice totals computes each slice's initial value, and the slices then run in
parallel. A task holds either one slice of readings, which :mod:`pulselake.operators.slices` keeps small,
or one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.operators.slices import SLICE_WIDTH, assign_time_slices


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    *,
    ties: Sequence[Column | str] = (),
    include_own: bool = True,
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Add a running aggregate for each of ``values``, partitioned by ``keys`` and ordered by ``start_time``.

    ``agg_func`` is ``F.max``, ``F.min`` or ``F.sum``. ``ties`` lists tiebreakers for equal start times, and
    ``include_own=False`` excludes the current row. The result is exact, with unbounded lookback.
    """
    agg_exprs = [agg_func(name).alias(name) for name in values]
    sliced_df, totals_df = assign_time_slices(
        df.withColumns(dict(values)), keys, width, agg_exprs
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values_df = totals_df.withColumns(
        {name: agg_func(name).over(preceding_window) for name in values}
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.desc("_inherited"), "start_time", *ties)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    return (
        sliced_df.withColumn("_inherited", F.lit(False))
        .unionByName(
            initial_values_df.withColumn("_inherited", F.lit(True)),
            allowMissingColumns=True,
        )
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter(~F.col("_inherited"))
        .drop("_slice", "_slice_end", "_inherited")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``start_time`` and ``columns``, null for a series' first row."""
    return with_running_aggregates(
        df,
        keys,
        F.max,
        {"previous": F.struct("start_time", *columns)},
        include_own=False,
    )
