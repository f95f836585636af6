"""Exact ranks and percentiles, computed without holding a group's values in memory.

A *ranking* has one row per group and distinct value, with ``below`` (exclusive cumulative count),
``through`` (inclusive cumulative count) and ``total``. Use :func:`rank_values` for many moderately
sized groups, and :func:`rank_values_banded` when some of them may be large. For a few very large
groups, :func:`rank_bands` ranks a histogram and :func:`rank_within_bands` then ranks each band (bin)
independently, either all of them or only those containing a requested percentile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Adjacent bands differ by about one part in this many, so values up to a million need about 14,000 bands.
_BAND_RESOLUTION = 1000


def _cumulative_count(keys: Sequence[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(running_window)


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank the non-null column ``value_col`` within each group of ``keys``."""
    return (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("through", _cumulative_count(keys, value_col))
        .withColumn("total", F.sum("count").over(Window.partitionBy(*keys)))
        .select(
            *keys,
            value_col,
            (F.col("through") - F.col("count")).alias("below"),
            "through",
            "total",
        )
    )


def value_band(value: Column) -> Column:
    """Map a finite ``value`` to a band, positive only if the value is. Bands are log-scale, so outliers add few."""
    return F.ceil(F.signum(value) * F.log1p(F.abs(value)) * _BAND_RESOLUTION)


def rank_bands(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the ``band`` column, a coarse bin index that is non-decreasing in the underlying value."""
    return rank_values(df, keys, "band")


def rank_within_bands(
    df: DataFrame, bands_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ranking of ``value_col`` restricted to ``bands_df``, a subset of the :func:`rank_bands` output."""
    band_key = [*keys, "band"]
    return (
        df.join(bands_df.select(*band_key, "below", "total"), band_key)
        .groupBy(*band_key, "below", "total", value_col)
        .count()
        .withColumn("through", F.col("below") + _cumulative_count(band_key, value_col))
        .select(
            *keys,
            value_col,
            (F.col("through") - F.col("count")).alias("below"),
            "through",
            "total",
        )
    )


def rank_values_banded(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank like :func:`rank_values`, but limit each window partition to one band or one row per band."""
    counts_df = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("band", value_band(F.col(value_col)))
    )
    bands_df = (
        counts_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("before", _cumulative_count(keys, "band") - F.col("count"))
        .withColumn("total", F.sum("count").over(Window.partitionBy(*keys)))
        .drop("count")
    )
    band_window = Window.partitionBy(*keys, "band")
    ranked_df = (
        counts_df.unionByName(bands_df, allowMissingColumns=True)
        .withColumn(
            "through",
            F.max("before").over(band_window)
            + _cumulative_count([*keys, "band"], value_col),
        )
        .withColumn("total", F.max("total").over(band_window))
        .filter(F.col("count").isNotNull())
    )
    return ranked_df.select(
        *keys,
        value_col,
        (F.col("through") - F.col("count")).alias("below"),
        "through",
        "total",
    )


def contains_rank(rank: Column) -> Column:
    """Return whether a ranking row holds its group's ``rank``-th smallest value (1-based)."""
    return (F.col("below") < rank) & (rank <= F.col("through"))


def _percentile_position(fraction: float) -> Column:
    return fraction * (F.col("total") - 1)


def brackets_percentile(fraction: float) -> Column:
    """Return whether a ranking row is the lower or upper bound that :func:`percentile` interpolates between."""
    return contains_rank(F.floor(_percentile_position(fraction)) + 1) | contains_rank(
        F.ceil(_percentile_position(fraction)) + 1
    )


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate a group's ranking to a percentile, interpolating linearly between the two nearest values."""
    bound_value = F.when(brackets_percentile(fraction), F.col(value_col))
    weight = F.max(
        _percentile_position(fraction) - F.floor(_percentile_position(fraction))
    )
    return F.min(bound_value) + weight * (F.max(bound_value) - F.min(bound_value))
