"""Insights that stay right while their points arrive late, out of order and revised.

A revision can take back a result, which a streaming join or session window cannot do. So each job
appends the points that it needs to a log of its own, works out which people's days a batch can have
changed, and runs the batch computation on just those. Frames of ``subject_id, date`` name such days.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulselake.functions.points import (
    is_any_metric,
    is_metric,
    is_sleep_segment,
    start_date,
)
from pulselake.functions.times import (
    MICROSECOND,
    utc_midnight,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from pulselake.insights.activity import find_goal_reached_times
from pulselake.insights.heart import aggregate_by_sleep_stage
from pulselake.insights.sleep import NIGHT_GAP, nights
from pulselake.metrics import DAILY_STEP_GOAL, HEART_RATE, SLEEP, STEPS
from pulselake.operators.frames import collect_distinct_days, union_by_name
from pulselake.operators.staging import current_points
from pulselake.periods import DaySet
from pulselake.session import cached
from pulselake.streaming.runner import for_each_batch
from pulselake.warehouse.layout import RAW, Warehouse
from pulselake.warehouse.table import Table, TableSpec
from pulselake.warehouse.upserts import replace_keys

_SUBJECT_DAY_KEY = ["subject_id", "date"]

GOALS_REACHED = TableSpec(
    "goals_reached",
    "subject_id BIGINT, date DATE, steps DOUBLE, reached_at TIMESTAMP",
    "date",
    key=tuple(_SUBJECT_DAY_KEY),
)

NIGHTS = TableSpec(
    "nights",
    "subject_id BIGINT, night_start TIMESTAMP, night_end TIMESTAMP, segments BIGINT",
    "date",
    "night_start",
    key=("subject_id", "night_start"),
)

STAGE_HEART_RATE = TableSpec(
    "stage_heart_rate",
    "subject_id BIGINT, date DATE, sleep_stage STRING, avg_bpm DOUBLE, samples BIGINT",
    "date",
    key=(*_SUBJECT_DAY_KEY, "sleep_stage"),
)

# The few sleep segments that cross midnight, so that finding them takes no scan of all points.
_OVERNIGHT = TableSpec(
    "stage_heart_rate_overnight",
    "subject_id BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, month DATE",
    "month",
)


def track_step_goal(
    raw: DataFrame, warehouse: Warehouse, goal: int = DAILY_STEP_GOAL
) -> DataStreamWriter:
    """Keep the days that meet ``goal`` and when they did. A revision may move that time or withdraw the day."""

    def update(arrived: DataFrame, log: Table) -> None:
        with cached(_get_subject_days(arrived)) as changed:
            days = collect_distinct_days(changed, F.col("date"))
            replace_keys(
                warehouse[GOALS_REACHED],
                changed,
                find_goal_reached_times(_get_current_points(log, changed, days), goal),
                days,
            )

    return _build_incremental_writer(raw, warehouse, GOALS_REACHED, [STEPS], update)


def track_nights(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Keep each person's nights. A late segment may join two, and a revised one may split a night."""
    table = warehouse[NIGHTS]

    def update(arrived: DataFrame, log: Table) -> None:
        last_day = log.days()[-1]
        reach = shift_timestamp("start_time", -NIGHT_GAP), shift_timestamp(
            F.greatest("start_time", "end_time"), NIGHT_GAP
        )
        with (
            cached(
                arrived.select(
                    "subject_id", _explode_dates(*reach, last_day)
                ).distinct()
            ) as near,
            cached(
                _get_recompute_ranges(near, table.read_for_update(), last_day)
            ) as stretches,
        ):
            days = collect_distinct_days(stretches, F.col("date"))
            segments = current_points(
                _flag_for_recompute(log.read(days), "start_time", stretches).filter(
                    "redo"
                )
            )
            kept = _flag_for_recompute(
                table.read(days), "night_start", stretches
            ).filter(~F.col("redo"))
            content = union_by_name(
                rows.select(*table.schema.names) for rows in (kept, nights(segments))
            )
            table.rewrite_days(days, table.spread(content))

    return _build_incremental_writer(raw, warehouse, NIGHTS, [SLEEP], update)


def _get_recompute_ranges(
    near: DataFrame, stored: DataFrame, last_day: date
) -> DataFrame:
    """Per person and day, the ``first`` and ``last`` instant of what must be grouped into nights anew.

    That is each whole day that is ``near`` a changed segment, within a night's gap, and every ``stored``
    night that reaches such a day, for all of its length. No other night can gain or lose a segment.
    """
    # Nights have no longest length, so all are searched; the files' ranges of times rule out most.
    stored = stored.filter(
        collect_distinct_days(near, F.col("date")).meets(
            F.col("night_start"), F.col("night_end")
        )
    )
    night_dates = _explode_dates("night_start", "night_end", last_day)
    reopened = (
        stored.select("*", night_dates)
        .join(near, _SUBJECT_DAY_KEY, "left_semi")
        .drop("date")
        .distinct()
    )
    whole_days = near.select(
        "*",
        utc_midnight("date"),
        shift_timestamp(utc_midnight(F.date_add("date", 1)), -MICROSECOND),
    )
    return (
        reopened.select("subject_id", night_dates, "night_start", "night_end")
        .union(whole_days)
        .groupBy(*_SUBJECT_DAY_KEY)
        .agg(F.min("night_start").alias("first"), F.max("night_end").alias("last"))
    )


def _flag_for_recompute(rows: DataFrame, start: str, stretches: DataFrame) -> DataFrame:
    """Add ``redo``: whether the timestamp ``start`` lies in one of the person's ``stretches``."""
    placed = rows.withColumn("date", utc_date(start)).join(
        stretches, _SUBJECT_DAY_KEY, "left"
    )
    return placed.withColumn(
        "redo", F.col(start).between(F.col("first"), F.col("last")).eqNullSafe(True)
    )


def track_heart_rate_by_stage(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Keep the mean heart rate per person, day and sleep stage, whichever side arrives or changes first."""
    overnight = warehouse[_OVERNIGHT]

    def update(arrived: DataFrame, log: Table) -> None:
        crossing = arrived.filter(
            is_sleep_segment() & (utc_date("start_time") < utc_date("end_time"))
        )
        overnight.append(crossing.withColumn("month", F.trunc(start_date(), "month")))
        last_day = log.days()[-1]
        with (
            cached(_get_subject_days(arrived)) as changed,
            cached(_get_days_to_read(changed, overnight.read(), last_day)) as needed,
        ):
            rows = _compute_stage_heart_rate(log, needed, last_day)
            reopened = needed.filter("reopened").select(*_SUBJECT_DAY_KEY)
            days = collect_distinct_days(reopened, F.col("date"))
            replace_keys(
                warehouse[STAGE_HEART_RATE],
                reopened,
                rows.join(reopened, _SUBJECT_DAY_KEY, "left_semi"),
                days,
            )

    return _build_incremental_writer(
        raw, warehouse, STAGE_HEART_RATE, [HEART_RATE, SLEEP], update
    )


def _compute_stage_heart_rate(
    log: Table, person_days: DataFrame, last_day: date
) -> DataFrame:
    """:func:`by_sleep_stage` for the segments that start on ``person_days``.

    Most heart rates are taken awake. All versions of one start at the same time, so those of an hour that no
    segment reaches are left out together, before they are sorted.
    """
    versions = log.read(collect_distinct_days(person_days, F.col("date"))).select(
        "*", start_date()
    )
    sleep = versions.filter(is_metric(SLEEP)).join(
        person_days, _SUBJECT_DAY_KEY, "left_semi"
    )
    with cached(
        _compute_hour_bitmasks(sleep.filter(is_sleep_segment()), last_day)
    ) as asleep:
        # Filling the cache gives its true size, so that a small one is joined without shuffling the heart rates.
        asleep.count()
        pulses = versions.filter(is_metric(HEART_RATE)).join(asleep, _SUBJECT_DAY_KEY)
        pulses = pulses.filter(F.getbit("hours", utc_hour("start_time")) == 1)
        return aggregate_by_sleep_stage(
            union_by_name([current_points(sleep), current_points(pulses)])
        )


def _compute_hour_bitmasks(segments: DataFrame, last_day: date) -> DataFrame:
    """Per person and day, ``hours``: one bit for each UTC hour that one of ``segments`` touches."""
    first = F.when(
        F.col("date") == utc_date("start_time"), utc_hour("start_time")
    ).otherwise(0)
    last = F.when(
        F.col("date") == utc_date("end_time"), utc_hour("end_time")
    ).otherwise(23)
    hours = F.call_function("shiftleft", F.lit(2), last) - F.call_function(
        "shiftleft", F.lit(1), first
    )
    dated = segments.select(
        "subject_id",
        "start_time",
        "end_time",
        _explode_dates("start_time", "end_time", last_day),
    )
    return dated.groupBy(*_SUBJECT_DAY_KEY).agg(F.bit_or(hours).alias("hours"))


def _get_days_to_read(
    changed: DataFrame, overnight: DataFrame, last_day: date
) -> DataFrame:
    """The people's days to read, and for each whether its own rows are ``reopened``.

    A day's rows depend on the days that its segments run into. So a change also reopens each earlier
    day with a segment that reaches it, and a reopened day needs all the days that it reaches.
    """
    segment_dates = _explode_dates("start_time", "end_time", last_day)
    return (
        overnight.filter(
            collect_distinct_days(changed, F.col("date")).meets(
                F.col("start_time"), F.col("end_time")
            )
        )
        .select("*", segment_dates)
        .join(changed, _SUBJECT_DAY_KEY, "left_semi")
        .drop("date")
        .distinct()
        .select("*", segment_dates)
        .select(
            *_SUBJECT_DAY_KEY,
            (F.col("date") == utc_date("start_time")).alias("reopened"),
        )
        .union(changed.select("*", F.lit(True)))
        .groupBy(*_SUBJECT_DAY_KEY)
        .agg(F.bool_or("reopened").alias("reopened"))
    )


def _build_incremental_writer(
    raw: DataFrame,
    warehouse: Warehouse,
    result: TableSpec,
    metrics: list[str],
    update: Callable[[DataFrame, Table], None],
) -> DataStreamWriter:
    """Log each batch's newest versions of ``metrics``, then call ``update`` with those and the log.

    A replayed batch only adds copies to the log, which change no current point.
    """
    log = warehouse[replace(RAW, name=f"{result.name}_input")]

    def apply(batch: DataFrame) -> None:
        with cached(current_points(batch)) as arrived:
            log.append(arrived)
            if log.days():
                update(arrived, log)

    return for_each_batch(
        raw.filter(is_any_metric(metrics)), warehouse, result.name, apply
    )


def _get_subject_days(points: DataFrame) -> DataFrame:
    return points.select("subject_id", start_date()).distinct()


def _explode_dates(first: Column | str, last: Column | str, last_day: date) -> Column:
    """A row per ``date`` between two instants. No point starts after ``last_day``, so later ones are left out."""
    return F.explode(
        F.sequence(utc_date(first), F.least(utc_date(last), F.lit(last_day)))
    ).alias("date")


def _get_current_points(log: Table, person_days: DataFrame, days: DaySet) -> DataFrame:
    """The current points on ``person_days``, which all lie in ``days``."""
    return current_points(
        log.read(days)
        .select("*", start_date())
        .join(person_days, _SUBJECT_DAY_KEY, "left_semi")
    )
