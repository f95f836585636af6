"""Split each series into time slices that are small relative to an average shuffle partition.

Slices are six hours wide by default. Oversized slices are subdivided, repeatedly if their rows are
concentrated in a burst, so only the accounts that need narrow slices incur the overhead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import HOUR, micros
from pulselake.session import materialize

SLICE_WIDTH = 6 * HOUR

# A slice is oversized if its row count exceeds both _LIGHT_ROWS and the average rows per task / _SLICES_PER_TASK.
_LIGHT_ROWS = 1000
_SLICES_PER_TASK = 2

_MIN_PARTITIONS = 64


def assign_time_slices(
    df: DataFrame,
    keys: Sequence[str],
    width: timedelta = SLICE_WIDTH,
    agg_exprs: Sequence[Column] = (),
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to a time slice by ``start_time``, returning the sliced rows and a slice summary.

    Rows gain the bounds ``_slice`` and ``_slice_end`` in epoch microseconds. The summary is materialized and has
    one row per ``keys`` and slice, with the aggregates ``agg_exprs``. The number of oversized slices is less than
    twice the shuffle partition count, which bounds the broadcast used to subdivide them.
    """
    event_time = F.unix_micros("start_time")
    start = F.col("_slice")
    end = F.col("_slice_end")
    sliced_df = df.withColumn(
        "_slice", event_time - F.pmod(event_time, micros(width))
    ).withColumn("_slice_end", start + micros(width))
    target_slice_count = _SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    splittable_rows = F.when(F.min(event_time) < F.max(event_time), F.count("*")).alias(
        "_divisible"
    )
    while True:
        summary_df = materialize(
            sliced_df.groupBy(*keys, start, end).agg(
                F.count("*").alias("_rows"), splittable_rows, *agg_exprs
            )
        )
        total_rows, max_splittable_rows = (
            summary_df.agg(F.sum("_rows"), F.max("_divisible")).fillna(0).first()
        )
        row_limit = max(_LIGHT_ROWS, total_rows / target_slice_count)
        if max_splittable_rows <= row_limit:
            return sliced_df, summary_df.drop("_rows", "_divisible")
        subslice_width = F.ceil(
            (end - start)
            / F.greatest(4 * F.col("_rows") / row_limit, F.lit(_MIN_PARTITIONS))
        )
        oversized_df = summary_df.filter(F.col("_divisible") > row_limit).select(
            *keys, start, subslice_width.alias("_part")
        )
        subslice_start = event_time - F.pmod(event_time - start, "_part")
        bounds = {
            "_slice": F.coalesce(subslice_start, start),
            "_slice_end": F.least(subslice_start + F.col("_part"), end),
        }
        sliced_df = (
            sliced_df.join(F.broadcast(oversized_df), [*keys, "_slice"], "left")
            .withColumns(bounds)
            .select(*sliced_df.columns)
        )
