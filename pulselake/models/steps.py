"""Step models: a daily forecast for the coming week and a midday prediction of goal completion."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.daily import days_before
from pulselake.functions.numbers import clamp
from pulselake.functions.points import is_metric, start_date
from pulselake.functions.times import DAY, utc_hour
from pulselake.metrics import DAILY_STEP_GOAL, STEPS
from pulselake.models.logistic import fit_logits
from pulselake.operators.reports import daily_steps
from pulselake.session import materialize

MIN_HISTORY_DAYS = 14

# Half-life of the exponential weights, in recorded days, so the forecast adapts to new habits.
_HALF_LIFE_DAYS = 7

# Daily steps are clipped to within this factor of the subject's median.
_OUTLIER_FACTOR = 2.5

# Shrinkage prior: a subject's weekend effect gets half weight after this many observed weekend days.
_WEEKEND_PRIOR_DAYS = 3

_RECENT_DAYS = 28
_MIDDAY_HOUR = 12


def _is_weekend() -> Column:
    return F.weekday("date") >= 5


def forecast(daily_df: DataFrame, first_day: date, days: int = 7) -> DataFrame:
    """Forecast each subject's steps for ``days`` days from ``first_day``, using earlier rows of the daily report.

    The model is a recency-weighted level plus a weekend effect, both in log space, so it estimates a
    typical day rather than the mean. ``actual_steps`` holds the observed value where available.
    """
    last_day = first_day + (days - 1) * DAY
    steps_df = daily_steps(daily_df).filter(
        F.col("steps").isNotNull() & (F.col("date") <= last_day)
    )
    log_steps = F.col("level") + F.when(
        _is_weekend(), F.col("weekend_effect")
    ).otherwise(0)
    return (
        _fit_step_baselines(steps_df, is_history=F.col("date") < first_day)
        .filter(F.col("history_days") >= MIN_HISTORY_DAYS)
        .withColumn("date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .select(
            "subject_id",
            "date",
            "history_days",
            F.try_element_at("later_steps", "date").alias("actual_steps"),
            F.greatest(F.expm1(log_steps), F.lit(0.0)).alias("predicted_steps"),
        )
    )


def _fit_step_baselines(steps_df: DataFrame, is_history: Column) -> DataFrame:
    """Fit each subject's weekday ``level`` and ``weekend_effect`` on history rows; collect held-out steps by date."""
    subject_window = Window.partitionBy("subject_id")
    log_steps = F.when(is_history, F.log1p(F.greatest("steps", F.lit(0.0))))
    log_median = F.median(log_steps).over(subject_window)
    max_deviation = math.log(_OUTLIER_FACTOR)
    age_days = F.count_if(is_history).over(subject_window.orderBy(F.desc("date")))
    weighted_df = steps_df.withColumns(
        {
            "log_steps": clamp(
                log_steps, log_median - max_deviation, log_median + max_deviation
            ),
            "weight": F.when(is_history, F.pow(0.5, age_days / _HALF_LIFE_DAYS)),
        }
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value) / F.sum("weight")

    is_weekend = _is_weekend()
    weekend_days = F.count_if(is_weekend & is_history)
    raw_effect = F.avg(F.when(is_weekend, F.col("log_steps"))) - F.avg(
        F.when(~is_weekend, F.col("log_steps"))
    )
    weekend_effect = (
        F.coalesce(raw_effect, F.lit(0.0))
        * weekend_days
        / (weekend_days + _WEEKEND_PRIOR_DAYS)
    )
    return weighted_df.groupBy("subject_id").agg(
        F.count_if(is_history).alias("history_days"),
        (
            weighted_mean(F.col("log_steps"))
            - weekend_effect * weighted_mean(is_weekend.cast("int"))
        ).alias("level"),
        weekend_effect.alias("weekend_effect"),
        F.map_from_entries(
            F.collect_list(F.when(~is_history, F.struct("date", "steps")))
        ).alias("later_steps"),
    )


def predict_goal_probability(
    points: DataFrame, first_day: date, goal: int = DAILY_STEP_GOAL
) -> DataFrame:
    """Predict the probability, as of 12:00 UTC, of meeting ``goal`` on each day from ``first_day``.

    The model is trained on days before ``first_day``. Features use only that morning and the preceding days.
    """
    morning_steps = F.sum(
        F.when(utc_hour("start_time") < _MIDDAY_HOUR, F.col("value")).otherwise(0.0)
    )
    afternoon_steps = F.col("steps") - F.col("morning_steps")
    lookback = days_before(["subject_id"], _RECENT_DAYS)
    sufficient_afternoons = F.filter(
        "afternoons", lambda steps: F.col("morning_steps") + steps >= goal
    )
    daily_df = materialize(
        points.filter(is_metric(STEPS) & F.col("value").isNotNull())
        .groupBy("subject_id", start_date())
        .agg(morning_steps.alias("morning_steps"), F.sum("value").alias("steps"))
        .withColumn(
            "afternoons", F.sort_array(F.collect_list(afternoon_steps).over(lookback))
        )
        .select(
            "subject_id",
            "date",
            "morning_steps",
            (F.col("steps") >= goal).alias("met"),
            F.get("afternoons", (F.size("afternoons") / 2).cast("int")).alias(
                "usual_afternoon"
            ),
            ((F.size(sufficient_afternoons) + 0.5) / (F.size("afternoons") + 1)).alias(
                "share_sufficient"
            ),
        )
    )
    features = [
        clamp(F.col("morning_steps") / goal, 0, 1.5) - 0.5,
        (F.col("morning_steps") >= goal).cast("int"),
        clamp((F.col("morning_steps") + F.col("usual_afternoon")) / goal, 0, 2) - 1,
        F.log(F.col("share_sufficient") / (1 - F.col("share_sufficient"))),
    ]
    missed_logit, met_logit = fit_logits(
        daily_df.filter(F.col("date") < first_day), features, F.col("met"), classes=2
    )
    return daily_df.filter(F.col("date") >= first_day).select(
        "subject_id",
        "date",
        "morning_steps",
        "met",
        (1 / (1 + F.exp(missed_logit - met_logit))).alias("probability"),
    )
