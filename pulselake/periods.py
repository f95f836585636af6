"""Time periods that a run processes: a half-open window or a set of individual days.

Both types share an interface, so every refresh step accepts either. Use ``day in period`` to prune
partitions and ``period.holds(column)`` to filter rows. All times are UTC.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.functions.times import DAY, MICROSECOND, WEEK

Moment = datetime | date | str


def to_instant(moment: Moment) -> datetime:
    """Convert a datetime, date or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    elif not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def _any_of(conditions: list[Column]) -> Column:
    """Combine ``conditions`` with OR, using a balanced tree to avoid deeply nested expressions."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


@dataclass(frozen=True)
class RunWindow:
    """The half-open time interval ``[start, end)``. A ``None`` bound leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if any(
            bound and bound.utcoffset() != timedelta(0)
            for bound in (self.start, self.end)
        ):
            raise ValueError(
                "bounds must be UTC datetimes; RunWindow.between converts other forms"
            )
        if self.start and self.end and self.start >= self.end:
            raise ValueError(
                f"the run window [{self.start}, {self.end}) is empty or reversed"
            )

    @classmethod
    def between(cls, start: Moment | None, end: Moment | None) -> RunWindow:
        return cls(
            *(None if bound is None else to_instant(bound) for bound in (start, end))
        )

    @classmethod
    def parse(cls, text: str) -> RunWindow:
        """Parse the ``START/END`` format produced by ``str``, where ``..`` means unbounded."""
        bounds = text.split("/")
        if len(bounds) != 2:
            raise ValueError(f"{text!r} is not a window of the form START/END")
        return cls.between(*(None if bound == ".." else bound for bound in bounds))

    @classmethod
    def trailing(cls, as_of: Moment, days: int) -> RunWindow:
        """Return the window of ``days`` * 24 hours ending at ``as_of``."""
        end = to_instant(as_of)
        return cls(end - days * DAY, end)

    @classmethod
    def days_before(cls, as_of: Moment, days: int) -> RunWindow:
        """Return the window of ``days`` calendar days before the date of ``as_of``."""
        return cls.trailing(to_instant(as_of).date(), days)

    def holds(self, timestamp: Column) -> Column:
        """Return a predicate for timestamps within the window. Nulls evaluate to false."""
        in_window = timestamp.isNotNull()
        if self.start:
            in_window &= timestamp >= F.lit(self.start)
        if self.end:
            in_window &= timestamp < F.lit(self.end)
        return in_window

    def __contains__(self, day: date) -> bool:
        """Return whether ``day`` overlaps the window."""
        return (not self.start or self.start.date() <= day) and (
            not self.end or day <= self._last_day()
        )

    def whole_days(self) -> RunWindow:
        """Return the window expanded to day boundaries."""
        return self.between(
            self.start and self.start.date(), self.end and self._last_day() + DAY
        )

    def whole_weeks(self) -> RunWindow:
        """Return the window expanded to week boundaries. Weeks start on Monday."""
        return self.between(
            self.start and _week_start(self.start.date()),
            self.end and _week_start(self._last_day()) + WEEK,
        )

    def day_count(self) -> float:
        """Return the number of days the window overlaps, or infinity if it is unbounded."""
        return (
            (self._last_day() - self.start.date()).days + 1
            if self.start and self.end
            else math.inf
        )

    def _last_day(self) -> date:
        return (self.end - MICROSECOND).date()

    def __str__(self) -> str:
        return "/".join(
            bound.isoformat() if bound else ".." for bound in (self.start, self.end)
        )


@dataclass(frozen=True)
class DaySet:
    """A set of possibly non-contiguous days, such as the dates in a batch of late-arriving points."""

    days: frozenset[date]

    def holds(self, timestamp: Column) -> Column:
        """Return a predicate for timestamps on any of the days. Nulls evaluate to false."""
        return timestamp.isNotNull() & self.meets(timestamp, timestamp)

    def meets(self, min_time: Column, max_time: Column) -> Column:
        """Return a pushdown-friendly predicate for whether ``[min_time, max_time]`` overlaps any of the days."""
        return _any_of(
            [
                (max_time >= window.start) & (min_time < window.end)
                for window in self.windows()
            ]
        )

    def __contains__(self, day: date) -> bool:
        return day in self.days

    def __bool__(self) -> bool:
        return bool(self.days)

    def day_count(self) -> int:
        return len(self.days)

    def whole_days(self) -> DaySet:
        return self

    def whole_weeks(self) -> DaySet:
        week_starts = {_week_start(day) for day in self.days}
        return DaySet(
            frozenset(
                week_start + offset * DAY
                for week_start in week_starts
                for offset in range(7)
            )
        )

    def windows(self) -> list[RunWindow]:
        """Return one window per contiguous range of days, in chronological order."""
        ordinals = {day.toordinal() for day in self.days}
        starts = sorted(day for day in self.days if day.toordinal() - 1 not in ordinals)
        ends = sorted(day for day in self.days if day.toordinal() + 1 not in ordinals)
        return [
            RunWindow.between(start, end + DAY if end < date.max else None)
            for start, end in zip(starts, ends)
        ]

    def __str__(self) -> str:
        return ",".join(map(str, self.windows()))


Period = RunWindow | DaySet

ALL_TIME = RunWindow()
