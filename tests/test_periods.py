from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulselake.functions.times import DAY
from pulselake.periods import ALL_TIME, DaySet, RunWindow, to_instant


@pytest.mark.parametrize("end", ["2024-01-02", "2024-01-01"])
def test_rejects_empty_or_reversed_window(end):
    with pytest.raises(ValueError, match="empty or reversed"):
        RunWindow.between("2024-01-02", end)


def test_naive_datetime_bound_requires_conversion_to_utc():
    with pytest.raises(ValueError, match="UTC"):
        RunWindow(datetime(2024, 1, 1))
    assert (
        to_instant(datetime(2024, 1, 1))
        == to_instant("2024-01-01T02:00+02:00")
        == datetime(2024, 1, 1, tzinfo=UTC)
    )


def test_window_contains_only_overlapping_dates():
    window = RunWindow.between("2024-01-02 23:00", "2024-01-04")
    assert [day for day in range(1, 6) if date(2024, 1, day) in window] == [2, 3]


def test_window_expands_to_day_and_week_boundaries():
    window = RunWindow.between("2024-01-03 06:00", "2024-01-08 00:00:01")
    assert window.whole_days() == RunWindow.between("2024-01-03", "2024-01-09")
    assert window.whole_weeks() == RunWindow.between("2024-01-01", "2024-01-15")
    assert window.whole_weeks().whole_weeks() == window.whole_weeks()
    assert ALL_TIME.whole_weeks() == ALL_TIME


def test_trailing_window_ends_at_given_timestamp():
    assert RunWindow.trailing("2024-01-15 08:00", 14) == RunWindow.between(
        "2024-01-01 08:00", "2024-01-15 08:00"
    )


@given(st.frozensets(st.dates(date(2024, 1, 1), date(2024, 1, 28))))
def test_day_set_and_its_windows_cover_same_dates(days):
    calendar = [date(2023, 12, 25) + offset * DAY for offset in range(42)]
    windows = DaySet(days).windows()
    weeks = {day.isocalendar().week for day in days}
    assert {day for day in calendar if any(day in window for window in windows)} == days
    assert DaySet(days).whole_weeks().days == {
        day for day in calendar if day.isocalendar().week in weeks
    }
