"""Model long-term changes in each subject's resting heart rate and step count.

Spark first aggregates the points to one value per subject and day. The input to each fit is therefore
bounded by the number of calendar days, and one Arrow batch holds the arrays of many subjects.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.points import has_plausible_start_time
from pulselake.insights.heart import select_resting_readings
from pulselake.models.series import fit_robust_line, segment_series
from pulselake.operators.reports import daily_steps

MIN_DAYS = 7

# Reduction in the sum of squared deviations of log steps required to justify an additional period.
PERIOD_PENALTY = 1.0


def _collect_histories(daily: DataFrame, value_col: str, min_days: int) -> DataFrame:
    """Collect (date, value) pairs into a sorted ``history`` array for each subject with at least ``min_days`` days."""
    return (
        daily.groupBy("subject_id")
        .agg(F.sort_array(F.collect_list(F.struct("date", value_col))).alias("history"))
        .where(F.size("history") >= min_days)
    )


def fit_resting_heart_rate_trends(points: DataFrame) -> DataFrame:
    """Fit a linear resting heart rate trend per subject, robust to outliers such as sick days and sensor errors."""

    @F.pandas_udf("ARRAY<DOUBLE>")
    def fit_endpoints(days: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([fit_robust_line(*history) for history in zip(days, values)])

    resting = select_resting_readings(points.where(has_plausible_start_time()))
    return (
        _collect_histories(resting, "resting_bpm", MIN_DAYS)
        .withColumn(
            "ends",
            fit_endpoints(
                F.transform("history.date", F.unix_date), "history.resting_bpm"
            ),
        )
        .select(
            "subject_id",
            F.size("history").cast("long").alias("days"),
            F.array_min("history.date").alias("first_date"),
            F.array_max("history.date").alias("last_date"),
            F.col("ends")[0].alias("first_bpm"),
            F.col("ends")[1].alias("last_bpm"),
        )
    )


def segment_daily_steps(
    daily: DataFrame, min_days: int = MIN_DAYS, penalty: float = PERIOD_PENALTY
) -> DataFrame:
    """Split each subject's days with steps in the ``daily`` report into stable periods by change point detection."""

    @F.pandas_udf("ARRAY<INT>")
    def assign_periods(steps: pd.Series) -> pd.Series:
        return pd.Series(
            [segment_series(np.log(history), min_days, penalty) for history in steps]
        )

    return (
        _collect_histories(
            daily_steps(daily).where(F.col("steps") > 0), "steps", min_days
        )
        .withColumn("period", assign_periods("history.steps"))
        .select(
            "subject_id",
            F.inline(F.arrays_zip("history", "period")).alias("day", "period"),
        )
        .groupBy("subject_id", "period")
        .agg(
            F.min("day.date").alias("first_date"),
            F.max("day.date").alias("last_date"),
            F.count("*").alias("days"),
            F.avg("day.steps").alias("mean_steps"),
        )
        .drop("period")
    )
