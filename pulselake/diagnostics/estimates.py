"""Population-level statistics from fixed-size sketches that are built before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.points import is_valid_heart_rate, start_date
from pulselake.functions.times import week_start

# HyperLogLog with 2**14 registers has a standard error of 0.8 percent.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

HEART_RATE_QUANTILES = {"p10_bpm": 0.1, "p50_bpm": 0.5, "p90_bpm": 0.9, "p99_bpm": 0.99}


def estimate_active_subjects(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct subjects per metric by day, week and month, merging daily sketches for longer periods."""
    grains = {
        "day": F.col("date"),
        "week": week_start("date"),
        "month": F.trunc("date", "month"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in grains.items()
    )
    return (
        raw_df.filter(F.col("start_time").isNotNull())
        .groupBy(start_date(), "data_type")
        .agg(F.hll_sketch_agg("subject_id", _HLL_BITS).alias("sketch"))
        .select(F.inline(F.array(*periods)), "data_type", "sketch")
        .groupBy("grain", "period_start", "data_type")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("subjects"))
    )


def estimate_heart_rate_quantiles(points_df: DataFrame) -> DataFrame:
    """Compute the exact sample count and approximate heart rate quantiles per day across all subjects."""
    quantiles = F.percentile_approx(
        "value", list(HEART_RATE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        points_df.filter(is_valid_heart_rate())
        .groupBy(start_date())
        .agg(F.count("*").alias("samples"), quantiles.alias("estimates"))
        .withColumns(
            {
                name: F.col("estimates")[index]
                for index, name in enumerate(HEART_RATE_QUANTILES)
            }
        )
        .drop("estimates")
    )


def estimate_raw_redundancy(raw_df: DataFrame) -> DataFrame:
    """Compare the exact raw row count with the approximate distinct point count, per week and metric."""
    sketch = F.hll_sketch_agg(F.xxhash64("subject_id", "start_time"), _HLL_BITS)
    return (
        raw_df.filter(F.col("start_time").isNotNull())
        .groupBy(week_start(start_date()).alias("week_start"), "data_type")
        .agg(
            F.count("*").alias("raw_rows"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias("points"),
        )
        .withColumn("rows_per_point", F.col("raw_rows") / F.col("points"))
    )


def find_heavy_hitter_subjects(
    raw_df: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Return the accounts with at least ``1 / share_denominator`` of the raw log's rows.

    Counts are exact because map-side partial aggregation is cheaper than a frequency sketch.
    """
    counts_df = raw_df.groupBy("subject_id").agg(F.count("*").alias("estimated_rows"))
    return counts_df.filter(
        F.col("estimated_rows") * share_denominator >= raw_df.count()
    )
